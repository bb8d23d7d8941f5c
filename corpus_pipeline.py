"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; every stage's result is written before the next one
reads it, so a lost executor never costs more than a stage. Rows with NULL or
empty texts, NULL ids or repeated ids are documents like any other, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import jobs, passages, secrets, simhash, toxicity
from cadence.llm.common import numbered, stored, unused
from cadence.session import new_work_dir
from cadence.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier doesn't call toxic. Texts without words are not toxic."""
    model = jobs.toxicity_model(spark, sf_dir, docs)
    score = unused(docs, "toxicity")
    return toxicity.scored(docs, "text", model, score).where(F.col(score) < 0.5).select(*docs.columns)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """A stored table without the rows of the given numbers."""
    name = unused(docs, "dropped_row")
    return numbered(docs, name).join(stored(rows.select(F.col("row").alias(name)), "dropped-rows"), name, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    All documents without words, those with NULL texts among them, are copies of
    each other, so one of them stays.
    """
    found = simhash.near_duplicates(numbered(docs, "row").select("row", "text"), "row", "text", width=3, distance=2)
    return _without(docs, found.where("id != component").select(F.col("id").alias("row")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no benchmark passage, not even with some words changed.

    Benchmark texts shorter than a passage must occur word for word. Documents
    without words repeat nothing.
    """
    found = passages.contaminated(docs, "doc_id", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return _without(docs, found.where(F.size("near_items") > 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, and NULL texts stay NULL."""
    return secrets.redacted(docs, "text", "n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences. One without text is just its closing token."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
