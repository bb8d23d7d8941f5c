"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm import (chat, filter_audit, licences, packing, passages, repeats, secrets, shards, simhash, token_codes, tokens, toxicity,
                         url_rules)
from cadence.session import new_work_dir
from cadence.sources.tables import read_table

URL_RULES = [
    url_rules.Rule("allow", "org/"),
    url_rules.Rule("block", "example.org/es/"),
    url_rules.Rule("block", "example.org/en/1"),
    url_rules.Rule("allow", "com/fr/"),
    url_rules.Rule("block", "com/de/"),
]


def held_out(doc_id: Column) -> Column:
    """One document in five, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The classifier fitted on the labels of all documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.train(toxicity.sample(docs, "doc_id", "text", labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from a model that does not react to mentions of groups."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.scored(docs, "text", toxicity_model(spark, folder, docs), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule or glob that decided."""
    return url_rules.judged(read_table(spark, folder, "pages").select("page_id", "url"), "url", URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the first document that it can be reached from by near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", width=3, distance=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in each document."""
    found = licences.licence_spans(read_table(spark, folder, "documents"), "doc_id", "text")
    enough = F.filter("notices", lambda n: n["covered"] >= licences.COVERED)
    joined = lambda x: F.array_join(F.sort_array(F.array_distinct(x)), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat(F.col("phrases.label"), F.transform(enough, lambda n: n["label"]))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
        F.transform(enough, lambda n: F.struct(n["label"].alias("label"), n["start"].alias("start"), n["end"].alias("end"))).alias("notices"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document, with their places."""
    docs, spans = secrets.secret_spans(read_table(spark, folder, "documents"), "doc_id", "text")
    rank = {kind.name: i for i, kind in enumerate(secrets.KINDS)}
    base = ("assign", "access", "hex")
    order = F.struct("start", F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))[F.col("kind")].alias("rank"), "end", "kind")
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(order)).alias("spans"))
    every = docs.join(listed, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))
    told = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint")
    return every.select(F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in base),
                        F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and report what the files hold."""
    path = new_work_dir(spark, "token-codes")
    docs = read_table(spark, folder, "documents")
    token_codes.write_tokens(docs, "doc_id", "text", tokens.definition(name="word_bpe_49k.json"), end=2, path=path)
    return token_codes.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words repeat passages of the benchmark, of which items, and of how many with some words changed."""
    found = passages.contaminated(read_table(spark, folder, "documents"), "doc_id", "text",
                                  read_table(spark, folder, "benchmark"), "item_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 2048 byte-level tokens, each document closed by id 1."""
    found = packing.pack_documents(docs, "doc_id", "text", tokens.definition(name="byte_bpe_50k.json"), end=1)
    return found.withColumnRenamed("id", "doc_id")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, out of eight that hold nearly the same bytes."""
    placed = shards.sharded(read_table(spark, folder, "documents"), "doc_id", "text", shards=8, map_path=new_work_dir(spark, "slot-map"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def repeat_summary(docs: DataFrame) -> DataFrame:
    """The repeated runs of each document: how many, the longest one, and checksums of all runs and of the text without repeats."""
    found = repeats.repeated_runs(docs, "doc_id", "text")
    # Of the longest runs the first, of those the one with the shortest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


class _ReadBack:
    """Checksums of what a conversation's formatted text says, taken from that text alone."""

    def __init__(self):
        self.turns = self.chars = self.learnt = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int, end: int, trained: bool) -> None:
        self.chars += len(piece)
        for role, text in chat.read_turns(piece):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        if trained:
            text = chat.unescaped(piece[start:end])
            self.learnt += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.said.hexdigest(), self.learnt, self.loss.hexdigest(), self.chars


def chat_checksums(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, and report what the formatted texts and their loss masks hold."""
    pieces = chat.formatted(conversations, "conv_id", "turn", "role", "text", reach=0)  # the default template looks at no other turn
    found = chat.folded(pieces, _ReadBack, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    return found.withColumnRenamed("conversation", "conv_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, by language, with the good and the toxic documents among it.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 3 % capitals A-Z. D: any of #$%&*|. E: the
    text of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.char_length("text") - F.char_length(F.translate("text", string.ascii_uppercase, ""))
    each = read_table(spark, folder, "documents").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), (n < 200).alias("A"), (100 * distinct < 50 * n).alias("B"),
        (100 * capitals > 3 * F.char_length("text")).alias("C"), F.col("text").rlike(r"[#$%&*|]").alias("D"))
    own = ["part", "digest", "A", "B", "C", "D"]
    # Rows with the same id and text count once here, so that no id and no text is too frequent for one task.
    rows = each.groupBy("doc_id", *own).count()
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = F.col("doc_id").isNotNull()
    alike = rows.join(labels, "doc_id", "left").groupBy(*own, "good", "toxic").agg(
        F.sum("count").alias("all"), F.sum(F.when(known, F.col("count"))).alias("with_id"),
        F.min(F.when(known, F.struct("doc_id", "count"))).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == least, F.col("first.count")).otherwise(0)
    copies = F.coalesce(F.col("with_id") - originals, F.lit(0))
    counted = alike.withColumn("copies", copies).select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("E"), F.col("copies").alias("documents")),
        F.struct(F.lit(False).alias("E"), (F.col("all") - F.col("copies")).alias("documents")))).alias("split")).select("*", "split.E", "split.documents")
    return filter_audit.interactions(
        counted.where("documents > 0"), F.col("part"), {f: F.col(f) for f in "ABCDE"}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}, F.col("documents"))
