"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import sys
import types

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import new_work_dir

# A word: digits, a-z and every character beyond ASCII. Texts are lower-cased
# in A-Z only before they are split.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPLITS = "spark.sql.leafNodeDefaultParallelism"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def unused(df: DataFrame, name: str) -> str:
    """The name, with underscores added until df has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet in the shared checkpoint folder and read it back.

    Later steps reuse the rows instead of computing them again, a lost executor
    costs only its own tasks, and Spark knows the size of what it joins.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_upto(df: DataFrame, rows: int, text: str | None = None, size: int = 64 << 20) -> DataFrame:
    """Have df broadcast if it has no more than so many rows; else Spark joins it by a shuffle.

    All columns but ``text`` must have a fixed size; where it is given, its
    values may not have more than ``size`` bytes in all.
    """
    lengths = F.lit(0) if text is None else F.octet_length(text)
    n, held = df.limit(rows + 1).agg(F.count("*"), F.sum(lengths)).first()
    return F.broadcast(df) if n <= rows and (held or 0) <= size else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a stored table.

    The number depends only on how the table's files are split, so two scans of
    the same table agree; ids that repeat or are missing do not matter. Spark
    splits small tables by the number of cores, which changes when executors
    come and go. The session therefore keeps the number it has now, unless it
    was given one.
    """
    spark = df.sparkSession
    if spark.conf.get(SPLITS, None) is None:
        spark.conf.set(SPLITS, str(spark.sparkContext.defaultParallelism))
    return df.withColumn(name, F.monotonically_increasing_id())


def in_small_batches(df: DataFrame) -> DataFrame:
    """Have Spark hand texts to Python workers a few megabytes at a time.

    By default a batch has 10,000 rows or 64 MB. The executor and its Python
    worker both hold it, for every task that runs. The session keeps its own
    limit if it was given one.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, "4m")
    return df


def worker_store() -> dict:
    """What a Python worker keeps from one task to the next, such as a loaded tokenizer."""
    return sys.modules.setdefault("cadence_worker_store", types.ModuleType("cadence_worker_store")).__dict__
