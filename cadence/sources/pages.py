"""Landed API response pages: validation, node extraction and normalisation.

Each page body is parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps JSON kinds, so a page is checked and unpacked with built-in
expressions in the JVM, with no Python per page. A page is usable ('ok')
when its body is a JSON object, carries no non-empty ``errors`` member,
has its node list at the top level or under a ``data`` wrapper, and every
known field of every node is either null or of its declared JSON kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import repo_owner, utc_day
from cadence.schemas import PULL_REQUEST_COLUMNS, RAW_NODE_KINDS, RAW_NODE_SCHEMA

OK, MALFORMED, ERROR, TYPE_MISMATCH = "ok", "malformed", "error", "type_mismatch"

PR_NODES_PATH = "search.nodes"
PR_PAGE_INFO_PATH = "search.pageInfo"
TEAM_NODES_PATH = "organization.teams.nodes"
TEAM_PAGE_INFO_PATH = "organization.teams.pageInfo"


# ---------------------------------------------------------------- JSON kinds


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == F.lit("STRING"), F.lit("string"))
        .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(s == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("number"))
    )


# A date, or a date and time with an optional offset.
_ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", "variant") if path else v


_KIND_PATTERN = {
    "string": r"^(VOID|STRING)$",
    "integer": r"^(VOID|BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$",
    "object": r"^(VOID$|OBJECT)",
    "array": r"^(VOID$|ARRAY)",
}


def _kind_ok(v: Column, kind: str) -> Column:
    """True when v is missing, JSON null, or of the declared kind.

    Objects and arrays are recognised by a strict cast (to an empty struct,
    to an array of variants), scalars by their variant type name; neither
    builds a type description of nested values.
    """
    absent = v.isNull() | F.is_variant_null(v)
    if kind == "object":
        return absent | F.try_variant_get(v, "$", "struct<>").isNotNull()
    if kind == "array":
        return absent | F.try_variant_get(v, "$", "array<variant>").isNotNull()
    s = F.coalesce(F.schema_of_variant(v), F.lit("VOID"))
    if kind == "time":
        is_time = F.try_variant_get(v, "$", "timestamp").isNotNull() & F.try_variant_get(v, "$", "string").rlike(_ISO_TIME)
        by_kind = F.element_at(F.create_map(F.lit("VOID"), F.lit(True), F.lit("STRING"), is_time), s)
        return F.coalesce(by_kind, F.lit(False))
    if kind not in _KIND_PATTERN:
        raise ValueError(kind)
    fits = absent | F.try_variant_get(v, "$", "bigint").isNotNull() if kind == "integer" else F.lit(True)
    return s.rlike(_KIND_PATTERN[kind]) & fits


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


_TOP_FIELDS = [p for p in RAW_NODE_KINDS if "." not in p and "[]" not in p]
_TOP_STRUCT = "struct<" + ",".join(f"`{p}`:variant" for p in _TOP_FIELDS) + ">"


def top_level_fields(node: Column) -> Column:
    """A node's top-level members as a struct of variants: one lookup for all of them."""
    return F.try_variant_get(node, "$", _TOP_STRUCT)


def node_fields_ok(top: Column) -> Column:
    """True when every known field of a raw node (given as ``top_level_fields``) has its kind."""
    out = F.lit(True)
    for path, kind in RAW_NODE_KINDS.items():
        if "[]" in path:
            continue
        head, _, rest = path.partition(".")
        value = top.getField(head)
        if rest:
            value = _get(value, rest)
        out = out & _kind_ok(value, kind)
    for list_path in ("commits.nodes", "labels.nodes"):
        inner = {p[len(list_path) + 3:]: k for p, k in RAW_NODE_KINDS.items() if p.startswith(list_path + "[]")}
        head, _, rest = list_path.partition(".")
        elems = _as_array(_get(top.getField(head), rest))
        out = out & F.coalesce(F.forall(elems, _elements_ok(inner)), F.lit(True))
    return out


def _elements_ok(inner: dict[str, str]):
    def element_ok(e: Column) -> Column:
        out = F.lit(True)
        for sub, kind in inner.items():
            out = out & _kind_ok(_get(e, sub), kind)
        return out

    return element_ok


# ---------------------------------------------------------------- pages


def _wrapped(v: Column, path: str) -> Column:
    """The array at path, at the top level or else under a 'data' wrapper (NULL if neither)."""
    return F.coalesce(
        F.try_variant_get(v, f"$.{path}", "array<variant>"),
        F.try_variant_get(v, f"$.data.{path}", "array<variant>"),
    )


def _wrapped_any(v: Column, path: str) -> Column:
    top = _get(v, path)
    return F.when(top.isNotNull(), top).otherwise(_get(v, f"data.{path}"))


def _errors_present(v: Column) -> Column:
    e = F.try_variant_get(v, "$.errors", "variant")
    kind = json_kind(e)
    size = F.coalesce(F.size(_as_array(e)), F.size(F.try_variant_get(e, "$", "map<string,variant>")), F.lit(0))
    text = F.try_variant_get(e, "$", "string")
    return (
        F.when(kind.isNull() | (kind == F.lit("null")), F.lit(False))
        .when(kind.isin("array", "object"), size > 0)
        .when(kind == F.lit("string"), F.length(text) > 0)
        .otherwise(kind != F.lit("boolean")) | F.coalesce(F.try_variant_get(e, "$", "boolean"), F.lit(False))
    )


def parse_pages(pages: DataFrame, nodes_path: str, page_info_path: str, node_check=None) -> DataFrame:
    """Attach ``_v`` (parsed body), ``_nodes`` (array<variant>), ``status``,
    ``node_count`` and ``has_next_page`` to every page row."""
    v = F.try_parse_json(F.col("body"))
    parsed = pages.withColumn("_v", v)
    # Valid JSON whose first character is '{' is an object.
    is_object = F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*\{")
    nodes = _wrapped(F.col("_v"), nodes_path)
    parsed = parsed.withColumn("_nodes", F.when(is_object, nodes))
    if node_check is None:
        fields_ok = F.lit(True)
    else:
        tops = F.transform(F.col("_nodes"), top_level_fields)
        fields_ok = F.coalesce(F.forall(tops, node_check), F.lit(True))
    status = (
        F.when(~is_object, F.lit(MALFORMED))
        .when(_errors_present(F.col("_v")) | F.col("_nodes").isNull(), F.lit(ERROR))
        .when(~fields_ok, F.lit(TYPE_MISMATCH))
        .otherwise(F.lit(OK))
    )
    has_next = F.try_variant_get(_wrapped_any(F.col("_v"), page_info_path), "$.hasNextPage", "boolean")
    return parsed.withColumn("status", status).select(
        "*",
        F.when(F.col("status") == OK, F.size("_nodes").cast("bigint")).alias("node_count"),
        F.when(F.col("status") == OK, has_next).alias("has_next_page"),
    )


STAGED_NODES = "_typed_nodes"


def parse_pr_pages(pages: DataFrame) -> DataFrame:
    """Parsed search pages; a frame written by ``stage_pages`` is already parsed."""
    if STAGED_NODES in pages.columns:
        return pages
    return parse_pages(pages, PR_NODES_PATH, PR_PAGE_INFO_PATH, node_fields_ok)


def stage_pages(pages: DataFrame, path: str) -> DataFrame:
    """Parse every landed search page once and write the result to ``path``.

    The written table keeps the page columns, the status, node count and
    hasNextPage, the body of unusable pages (for quarantine) and the nodes of
    usable pages as typed structs. Jobs that both quarantine and load read
    it instead of parsing the bodies twice; the write also cuts lineage.
    """
    parsed = parse_pr_pages(pages)
    typed = F.transform(F.col("_nodes"), lambda n: F.variant_get(n, "$", RAW_NODE_SCHEMA.simpleString()))
    meta = [c for c in pages.columns if c != "body"]
    parsed.select(
        *meta, "status", "node_count", "has_next_page",
        F.when(F.col("status") != OK, F.col("body")).alias("body"),
        F.when(F.col("status") == OK, typed).alias(STAGED_NODES),
    ).write.mode("overwrite").parquet(path)
    return pages.sparkSession.read.parquet(path)


def classify_pr_pages(pages: DataFrame) -> DataFrame:
    """Per page: status, node count and hasNextPage (set for 'ok' pages), and whether a
    later copy of the same fetch page is 'ok' (``recovered``).

    The latest usable copy per (fetch_id, page_no) is a partial aggregate
    joined back, so many copies of one page never meet in one task. Give a
    frame written by ``stage_pages`` to parse the bodies once.
    """
    parsed = parse_pr_pages(pages).select(
        "page_id", "fetch_id", "page_no", "fetched_at", "status", "node_count", "has_next_page"
    )
    last_ok = parsed.groupBy("fetch_id", "page_no").agg(
        F.max(F.when(F.col("status") == OK, F.col("fetched_at"))).alias("_last_ok")
    )
    from cadence.operators.quantiles import join_null_safe

    return join_null_safe(parsed, last_ok, ["fetch_id", "page_no"], "left").select(
        "page_id", "status", "node_count", "has_next_page",
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def usable_nodes(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Explode the nodes of usable pages of a parsed page frame.

    The status test sits inside the generator rather than in a filter: a
    filter on ``status`` would be pushed below the projection and evaluate
    the parse and the type checks a second time.
    """
    return parsed.select(*keep, F.explode(F.when(F.col("status") == OK, F.col("_nodes"))).alias("_node"))


def pr_nodes(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "fetched_at")) -> DataFrame:
    """One row per node of every usable page, in the raw API shape, with page columns ``keep``."""
    if STAGED_NODES in pages.columns:
        return pages.select(*keep, F.explode(STAGED_NODES).alias("_n")).select(*keep, "_n.*")
    exploded = usable_nodes(parse_pr_pages(pages), keep)
    node = F.variant_get(F.col("_node"), "$", RAW_NODE_SCHEMA.simpleString())
    return exploded.select(*keep, node.alias("_n")).select(*keep, "_n.*")


def normalize(nodes: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Map raw nodes to the 15 stored columns (plus ``keep``), without filtering."""
    author = F.when(
        F.col("author").isNotNull(),
        F.struct(F.col("author.login").alias("login"), F.col("author.__typename").alias("typename")),
    )
    first_commit = F.get(F.col("commits.nodes"), 0).getField("commit").getField("authoredDate")
    labels = F.coalesce(F.transform("labels.nodes", lambda x: x["name"]), F.array().cast("array<string>"))
    exprs = {
        "author": author,
        "firstCommittedAt": first_commit,
        "repository": F.when(F.col("repository").isNotNull(),
                             F.struct(F.col("repository.nameWithOwner").alias("nameWithOwner"))),
        "reviews": F.when(F.col("reviews").isNotNull(), F.struct(F.col("reviews.totalCount").alias("totalCount"))),
        "labelNames": labels,
    }
    return nodes.select(*keep, *[exprs.get(c, F.col(c)).alias(c) for c in PULL_REQUEST_COLUMNS])


def in_scope(rows: DataFrame, org: str, start=None, end=None) -> DataFrame:
    """Rows of one organisation (exact text before the first '/') merged within [start, end]."""
    cond = (repo_owner(F.col("repository.nameWithOwner")) == F.lit(org)) & F.col("mergedAt").isNotNull()
    if start is not None:
        cond = cond & (F.col("mergedAt") >= _instant(start))
    if end is not None:
        cond = cond & (F.col("mergedAt") <= _instant(end))
    return rows.where(cond)


def _instant(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp")


def latest_per_id(rows: DataFrame, order: tuple[str, ...] = ("fetched_at", "page_id"),
                  columns: list[str] | None = None) -> DataFrame:
    """One row per id: the copy with the greatest ``order`` (latest fetch, then larger page).

    ``max_by`` over a struct is a hash aggregate with partial aggregation, so
    repeated copies collapse map-side before the shuffle on id.
    """
    cols = columns or [c for c in rows.columns if c != "id"]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy("id").agg(best.alias("_b")).select("id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def fetched_pull_requests(pages: DataFrame, org: str = "orbitfox", start=None, end=None,
                          keep_order: bool = False) -> DataFrame:
    """The deduplicated batch a load applies: latest copy of each in-scope id, 15 columns."""
    nodes = normalize(pr_nodes(pages, ("page_id", "fetched_at")), ("page_id", "fetched_at"))
    scoped = in_scope(nodes, org, start, end)
    cols = PULL_REQUEST_COLUMNS[1:] + (["fetched_at", "page_id"] if keep_order else [])
    latest = latest_per_id(scoped, columns=cols)
    return latest.select(*PULL_REQUEST_COLUMNS, *(["fetched_at", "page_id"] if keep_order else []))


def fetched_by_day(pages: DataFrame, days: list, org: str = "orbitfox") -> DataFrame:
    """What one load per UTC day, oldest first, leaves of the pages: the 15 columns.

    Each day's load takes the latest copy of every id merged from its midnight
    to the next, both included. A row at the midnight between two loaded days
    is left by the later load alone.
    """
    nodes = in_scope(normalize(pr_nodes(pages, ("page_id", "fetched_at")), ("page_id", "fetched_at")), org)
    day = utc_day("mergedAt")
    midnight = F.unix_micros("mergedAt") % 86_400_000_000 == 0
    loads = F.array_compact(F.array(day, F.when(midnight, F.date_sub(day, 1))))
    each = nodes.withColumn("_load", F.explode(loads)).where(F.col("_load").isin(days))
    best = F.max_by(F.struct(*PULL_REQUEST_COLUMNS), F.struct("fetched_at", "page_id"))
    latest = each.groupBy("_load", "id").agg(best.alias("_b")).select("_load", "_b.*")
    return latest.where((utc_day("mergedAt") == F.col("_load")) | ~utc_day("mergedAt").isin(days)).select(*PULL_REQUEST_COLUMNS)


# ---------------------------------------------------------------- team pages


def parse_team_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages, TEAM_NODES_PATH, TEAM_PAGE_INFO_PATH)


def team_nodes(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "fetch_id", "page_no")) -> DataFrame:
    """One row per team node of every usable team page: name and uncapped repository list."""
    exploded = usable_nodes(parse_team_pages(pages), keep)
    repos = F.try_variant_get(F.col("_node"), "$.repositories.nodes", "array<struct<nameWithOwner: string>>")
    return exploded.select(
        *keep,
        F.try_variant_get(F.col("_node"), "$.name", "string").alias("name"),
        F.when(repos.isNotNull(), F.struct(repos.alias("nodes"))).alias("repositories"),
    )
