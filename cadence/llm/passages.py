"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds one posting for each place in the corpus where a word of the
benchmark stands. A passage is a run of consecutive benchmark words. To find a
passage, the postings of its rarest word give the places where it could begin;
those of its next rarest word, moved by the distance between the two, leave
few of them; the postings of all other words settle the rest. So frequent
words are looked up only near places where rare ones already agree.

Everything runs as DataFrame functions, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.common import broadcast_upto, numbered, stored, words

WINDOW = 10
CHANGES = 5  # one word in so many may be inserted, dropped or replaced
BROADCAST_TERMS = 2_000_000  # about 100 MB
BROADCAST_ROWS = 4_000_000  # row numbers, about 64 MB
LENGTH = -1  # the term under which a document's number of words is stored


def passages(items: DataFrame, id_column: str, text_column: str, window: int = WINDOW) -> DataFrame:
    """``item_id, passage`` (array of words): every run of window words; a shorter item is one passage."""
    each = items.select(F.col(id_column).alias("item_id"), words(F.col(text_column).cast("string")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return each.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), F.lit(window)).alias("passage")).distinct()


def index(docs: DataFrame, id_column: str, text_column: str, terms: DataFrame) -> DataFrame:
    """The postings of the given terms in a stored table of documents.

    Args:
        terms: ``word, term``, each word once.

    Returns:
        ``term, row, id, at``; at counts words from 0. Under the term LENGTH,
        each document has one posting whose ``at`` is its number of words.
    """
    rows = numbered(docs, "row").select("row", F.col(id_column).alias("id"), words(F.col(text_column).cast("string")).alias("w"))
    # The first entry is no word; it carries the length.
    places = rows.select("row", "id", F.size("w").alias("n"), F.posexplode(F.concat(F.array(F.lit("")), "w")).alias("at", "word"))
    return stored(places.join(broadcast_upto(terms, BROADCAST_TERMS, "word"), "word").select(
        "term", "row", "id", F.when(F.col("term") == LENGTH, F.col("n")).otherwise(F.col("at") - 1).alias("at")), "postings")


def occurrences(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where passages stand in the indexed documents.

    Args:
        wanted: ``passage_id, terms``: the terms of each passage in order.

    Returns:
        ``passage_id, row, start, length``.
    """
    counts = postings.where(F.col("term") != LENGTH).groupBy("term").count()
    each = wanted.select("passage_id", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    rarest = Window.partitionBy("passage_id").orderBy("count", "offset")
    # Common words stand in many passages; their counts go to the passages, not the passages to one task for each word.
    known = each.join(broadcast_upto(counts, BROADCAST_TERMS), "term").withColumn("rank", F.row_number().over(rarest)).withColumn(
        "known", F.count("*").over(Window.partitionBy("passage_id")))
    ranked = stored(known.where("known = length").drop("known", "count"), "ranked-terms")

    first = ranked.where("rank = 1").join(postings, "term").where("at >= offset").select(
        "passage_id", "length", "row", (F.col("at") - F.col("offset")).alias("start"))
    second = ranked.where("rank = 2").join(postings, "term").where("at >= offset").select(
        "passage_id", "row", (F.col("at") - F.col("offset")).alias("start"))
    both = first.where("length > 1").join(second, ["passage_id", "row", "start"])
    likely = stored(both.unionByName(first.where("length = 1")), "likely-passages")

    others = likely.where("length > 2").join(ranked.where("rank > 2").select("passage_id", "offset", "term"), "passage_id").select(
        "passage_id", "length", "row", "start", "term", (F.col("start") + F.col("offset")).alias("at"))
    # Frequent words have most of the postings; only those of documents that may hold a passage are moved.
    rows = broadcast_upto(likely.where("length > 2").select("row").distinct(), BROADCAST_ROWS)
    near = postings.join(rows, "row", "left_semi").select("row", "term", "at")
    agreed = others.join(near, ["row", "term", "at"]).groupBy("passage_id", "length", "row", "start").count()
    columns = ["passage_id", "row", "start", "length"]
    return likely.where("length <= 2").select(columns).unionByName(agreed.where("count = length - 2").select(columns))


def nearby(postings: DataFrame, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which texts have a passage in which documents, with some words changed or none.

    A passage of n words may lack n // CHANGES of them. The others stand as
    far from one of its rarest words as in the passage, give or take as many
    places.

    Args:
        texts: ``text_id, terms``: the terms of each whole text in order. Texts
            shorter than a passage are left out by the caller: with a word
            changed, a short question is another question.

    Returns:
        ``row, text_id``, each pair once.
    """
    shift = max(1, window // CHANGES)
    counts = postings.where(F.col("term") != LENGTH).groupBy("term").count()
    each = texts.select("text_id", F.size("terms").alias("size"), F.least(F.size("terms"), F.lit(window)).alias("length"),
                        F.posexplode("terms").alias("offset", "term"))
    begins = lambda low, high: F.sequence(F.greatest(F.lit(0), F.col(low) - F.col("length") + 1), F.least(high, F.col("size") - F.col("length")))
    # If all but k words are left, so are two of the k + 2 rarest.
    rarest = Window.partitionBy("text_id", "begin").orderBy("count", "offset")
    rare = stored(each.join(broadcast_upto(counts, BROADCAST_TERMS), "term", "left").fillna(0, ["count"]).withColumn("begin", F.explode(begins("offset", "offset"))).withColumn(
        "rank", F.row_number().over(rarest)).where(f"rank <= length div {CHANGES} + 2").select(
        "text_id", "size", "length", "offset", "term").distinct(), "rare-terms")

    beside = Window.partitionBy("row", "text_id").orderBy("start").rangeBetween(-shift, shift)
    hits = postings.join(broadcast_upto(rare, BROADCAST_TERMS), "term").select(
        "row", "text_id", "size", "length", "offset", (F.col("at") - F.col("offset")).cast("bigint").alias("start"))
    paired = hits.withColumn("least", F.min("offset").over(beside)).withColumn("most", F.max("offset").over(beside)).where(
        "length = 1 OR least < most")
    # Rare words that agree on the start and stand close together are looked at once.
    likely = stored(paired.groupBy("row", "text_id", "size", "length", "start", F.expr("offset div length").alias("part")).agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")), "likely-places")

    # A document is cut into cells, of which the words around such a place touch two at most.
    cell = lambda at: F.floor(at / (3 * window + 2 * shift))
    first = F.col("start") + F.col("low") - F.col("length") + 1 - shift
    last = F.col("start") + F.col("high") + F.col("length") - 1 + shift
    around = likely.withColumn("cell", F.explode(F.sequence(cell(first), cell(last))))
    rows = broadcast_upto(likely.select("row").distinct(), BROADCAST_ROWS)
    near = postings.where(F.col("term") != LENGTH).join(rows, "row", "left_semi").select(
        "row", "term", F.col("at").alias("place"), cell(F.col("at")).alias("cell"))
    other = broadcast_upto(each.select("text_id", "term", F.col("offset").alias("other")), BROADCAST_TERMS)
    allowed = F.greatest(F.lit(1), F.floor(F.col("length") / CHANGES))
    met = around.join(near, ["row", "cell"]).where(F.col("place").between(first, last)).join(other, ["text_id", "term"]).where(
        (F.col("other") > F.col("low") - F.col("length")) & (F.col("other") < F.col("high") + F.col("length"))
        & (F.abs(F.col("place") - F.col("other") - F.col("start")) <= allowed))
    needed = F.col("length") - F.floor(F.col("length") / CHANGES)
    words_met = met.groupBy("row", "text_id", "size", "length", "start", "low", "high").agg(
        F.collect_set(F.struct("other", "place")).alias("met")).where(F.size("met") >= needed)

    def enough(begin):
        inside = F.filter("met", lambda m: (m["other"] >= begin) & (m["other"] < begin + F.col("length")))
        # Repeated words of a passage need as many places.
        return (F.size(F.array_distinct(inside["other"])) >= needed) & (F.size(F.array_distinct(inside["place"])) >= needed)

    return words_met.where(F.exists(begins("low", "high"), enough)).select("row", "text_id").distinct()


def _in_terms(texts: DataFrame, id_column: str, words_column: str, terms: DataFrame) -> DataFrame:
    """The id and ``terms``: the term of each word, in order."""
    return texts.select(id_column, F.posexplode(words_column).alias("i", "word")).join(terms, "word").groupBy(id_column).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "term"))), lambda x: x["term"]).alias("terms"))


def _listed(found: DataFrame, name: str) -> DataFrame:
    """The sorted ids of the items found in each row."""
    return found.select("row", F.col("item_id").cast("string").alias("item")).distinct().groupBy("row").agg(
        F.sort_array(F.collect_list("item")).alias(name))


def contaminated(docs: DataFrame, id_column: str, text_column: str, items: DataFrame, item_id_column: str,
                 item_text_column: str, window: int = WINDOW) -> DataFrame:
    """Measure how much of each document repeats benchmark passages.

    Returns ``row, id, n_words, n_hit, items, near_items`` for every row of
    docs, repeated rows included: the number of words, of words inside any
    passage found word for word, the sorted ids (as strings) of the items whose
    passages were found so, and of those with a passage found when some words
    may have changed (see ``nearby``), which include the former. Items shorter
    than a passage are found word for word only. NULL and empty
    texts have no words. Items without words match nothing; repeated items
    count once.
    """
    runs = stored(passages(items, item_id_column, item_text_column, window), "passages")
    distinct = runs.select("passage").distinct()
    vocabulary = distinct.select(F.explode("passage").alias("word")).distinct().withColumn("term", F.monotonically_increasing_id())
    length = docs.sparkSession.createDataFrame([("", LENGTH)], "word string, term bigint")
    terms = stored(vocabulary.unionByName(length), "vocabulary")
    numbered_runs = stored(distinct.withColumn("passage_id", F.monotonically_increasing_id()), "passage-ids")
    wanted = _in_terms(numbered_runs, "passage_id", "passage", terms)
    whole = items.select(F.col(item_id_column).alias("item_id"), words(F.col(item_text_column).cast("string")).alias("w")).where(F.size("w") >= window)
    texts = stored(whole.groupBy("w").agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "text_id", F.monotonically_increasing_id()), "item-texts")

    postings = index(docs, id_column, text_column, terms)
    found = stored(occurrences(postings, stored(wanted, "passage-terms")), "found-passages")

    spans = found.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hits = spans.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    ids = runs.join(numbered_runs, "passage").select("item_id", "passage_id")
    exact = found.select("row", "passage_id").distinct().join(ids, "passage_id").select("row", "item_id")
    which = _listed(exact, "items")
    close = nearby(postings, stored(_in_terms(texts, "text_id", "w", terms), "text-terms"), window)
    changed = _listed(close.join(texts, "text_id").select("row", F.explode("item_ids").alias("item_id")).unionByName(exact), "near_items")

    every = postings.where(F.col("term") == LENGTH).select("row", "id", F.col("at").alias("n_words"))
    none = F.array().cast("array<string>")
    return every.join(hits.join(which, "row"), "row", "left").join(changed, "row", "left").select(
        "row", "id", F.col("n_words").cast("bigint").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
