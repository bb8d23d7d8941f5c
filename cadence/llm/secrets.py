"""Secrets in texts, with weak candidates confirmed by the parts they need.

A password assignment, an access key id or a long hexadecimal run is a finding
by itself. A user name, an unnamed key or a server address is not; such weak
parts are reported only when they complete a credential: a secret next to an
identifier or an endpoint, or an identifier next to a secret. And since ``key:``
begins many a sentence, the value of a weak secret must mix letters and digits.

Parts are linked by an interval join. A text is cut into cells as long as the
greatest gap allowed, each cell keeps the first start and the last end of the
parts of every role that touch it, and a candidate looks only at the cells it
touches and the two beside them. So the work grows with the number and length
of the parts, not with their pairs.

Everything runs as DataFrame functions. Texts are read once; later steps see
only the lengths of the pieces between matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.common import numbered, stored, unused

REACH = 200  # characters between the end of one part of a credential and the start of the next

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
# Digits within letters or letters within digits, as in generated values; "chapter12" is a word with a number.
_MIXED = r"(?=[A-Za-z0-9+/_=-]*(?:[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]))"


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the value, its least length and what the part is used for."""

    name: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool = False
    hints: tuple[str, ...] = ()  # a text without any of these has no match


KINDS = (
    Kind("assign", rf"(?i:(password|passwd|secret|token|api_?key)){_GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 6, "secret", hints=(":", "=")),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", hints=("AKIA",)),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, "secret"),
    Kind("identifier", rf"(?i:\b(user(?:name)?|login|account|client_?id)){_GIVEN}([A-Za-z0-9@_.-]+)", 2, 3, "identifier", True, (":", "=")),
    Kind("credential", rf"(?i:\b(pass|pwd|key|auth|credentials?)){_GIVEN}{_MIXED}([A-Za-z0-9+/_=-]+)", 2, 8, "secret", True, (":", "=")),
    Kind("endpoint", r"[a-z][a-z0-9+]*://[A-Za-z0-9.-]+", 0, 8, "endpoint", True, ("://",)),
)


def _lengths(parts: Column) -> Column:
    return F.transform(parts, lambda x: F.char_length(x))


def _found(text: Column, kind: Kind) -> Column:
    """Lengths of the pieces around the matches of one kind, of the matches and of their values."""
    may = F.lit(True)
    for i, hint in enumerate(kind.hints):
        may = text.contains(hint) if i == 0 else may | text.contains(hint)
    return F.when(may & text.rlike(kind.pattern), F.struct(
        F.lit(kind.name).alias("kind"),
        _lengths(F.split(text, kind.pattern, -1)).alias("gap"),
        _lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).alias("size"),
        _lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))).alias("value"),
    ))


def _pick(name: str, values: dict) -> Column:
    return F.create_map(*(x for k, v in values.items() for x in (F.lit(k), F.lit(v))))[F.col(name)]


def parts(found: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of every match that is long enough, in code points."""
    matches = found.select("row", F.explode("found").alias("f")).select(
        "row", "f.kind", F.posexplode(F.arrays_zip("f.gap", "f.size", "f.value")).alias("i", "m")).select(
        "row", "kind", "i", "m.gap", "m.size", "m.value")
    upto = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(upto).cast("bigint")
    return matches.withColumn("end", end).where(F.col("value") >= _pick("kind", {k.name: k.least for k in KINDS})).select(
        "row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def linked(found: DataFrame, reach: int = REACH) -> DataFrame:
    """All strong parts, and the weak ones that a complementary part stands next to."""
    each = found.withColumn("role", _pick("kind", {k.name: k.role for k in KINDS}))
    weak = F.col("kind").isin([k.name for k in KINDS if k.weak])
    touched = lambda beside: F.explode(F.sequence(F.floor(F.col("start") / reach) - beside, F.floor(F.col("end") / reach) + beside))
    near = each.withColumn("cell", touched(0)).groupBy("row", "cell", F.col("role").alias("other")).agg(
        F.min("start").alias("low"), F.max("end").alias("high"))
    completes = ((F.col("role") == "secret") & F.col("other").isin("identifier", "endpoint")
                 | (F.col("role") == "identifier") & (F.col("other") == "secret"))
    # Parts of one cell are never so far apart that one of them gives the start and another the end.
    close = (F.col("low") <= F.col("end") + reach) & (F.col("high") >= F.col("start") - reach)
    confirmed = each.where(weak & (F.col("role") != "endpoint")).withColumn("cell", touched(1)).join(near, ["row", "cell"]).where(completes & close)
    columns = ["row", "kind", "start", "end"]
    return each.where(~weak).select(columns).unionByName(confirmed.select(columns).distinct())


def secret_spans(docs: DataFrame, id_column: str, text_column: str, reach: int = REACH) -> tuple[DataFrame, DataFrame]:
    """Find the secrets of every text.

    Args:
        docs: a stored table; its rows are told apart by their place in it.

    Returns:
        ``row, id`` of every document, and ``row, kind, start, end`` of every
        finding, in code points with end exclusive. NULL texts are empty.
        Repeated rows each have their own findings.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = numbered(docs, "row").select("row", F.col(id_column).alias("id"), text.alias("text"))
    found = stored(rows.select("row", "id", F.array_compact(F.array(*(_found(F.col("text"), k) for k in KINDS))).alias("found")),
                   "secret-matches")
    matched = stored(parts(found.where(F.size("found") > 0)), "secret-parts")
    return found.select("row", "id"), linked(matched, reach)


def redacted(docs: DataFrame, text_column: str, length_column: str | None = None, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in a stored table's texts by a mark; all other text and all rows stay.

    Overlapping findings become one mark. Where ``length_column`` is given, it
    takes the new length of a changed text.
    """
    name, cut, last = (unused(docs, c) for c in ("secret_row", "secret_pieces", "secret_last"))
    _, spans = secret_spans(docs.select(text_column), text_column, text_column)
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A piece of text that stays begins where all earlier findings have ended.
    kept = spans.withColumn("before", before).where("start >= before").select(
        "row", F.struct(F.col("before").alias("from"), F.col("start").alias("to")).alias("piece"))
    ends = spans.groupBy("row").agg(F.max("end").alias("last"))
    cuts = kept.groupBy("row").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).join(ends, "row")
    text = F.col(text_column)
    pieces = F.transform(cut, lambda p: F.substring(text, p["from"].cast("int") + 1, (p["to"] - p["from"]).cast("int")))
    tail = F.substring(text, F.col(last).cast("int") + 1, F.char_length(text))
    new = F.concat(F.array_join(pieces, mark), F.lit(mark), tail)
    joined = numbered(docs, name).join(
        cuts.select(F.col("row").alias(name), F.col("pieces").alias(cut), F.col("last").alias(last)), name, "left")
    changed = F.col(cut).isNotNull()
    out = joined.withColumn(text_column, F.when(changed, new).otherwise(text))
    if length_column is not None:
        out = out.withColumn(length_column, F.when(changed, F.char_length(text_column).cast(docs.schema[length_column].dataType))
                             .otherwise(F.col(length_column)))
    return out.select(*docs.columns)
