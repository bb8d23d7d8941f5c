"""Tables that change by adding layers.

A layer holds new rows and names the range of a key column that they replace.
A row is current unless a later layer replaces the range that its key lies in.
So a change writes its own rows and nothing else, however large the table is.

A layer counts from the moment its record is written, after its rows. If a job
stops before that, readers never see the unfinished layer. Records number a
few dozen at most, as layers are merged into one from time to time. Files of
merged layers stay until the table's owner removes them; readers that began
before a merge still need them. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.store import path_exists

MERGE_AFTER = 24  # layers
RECORD = "number bigint, rows string, key string, low string, high string"


def _records(spark: SparkSession, path: str) -> list:
    """The layers in force, oldest first."""
    if not path_exists(spark, f"{path}/layers"):
        return []
    every = sorted(spark.read.schema(RECORD).parquet(f"{path}/layers").collect(), key=lambda r: r["number"])
    whole = [i for i, r in enumerate(every) if r["low"] is None and r["high"] is None]
    return every[whole[-1]:] if whole else every


def _replaced(record, kind: str) -> Column:
    """Whether a row's key lies in the range that a layer replaces; a NULL key lies in none."""
    key, bound = F.col(record["key"]), lambda name: F.lit(record[name]).cast(kind)
    inside = F.lit(True)
    if record["low"] is not None:
        inside &= key >= bound("low")
    if record["high"] is not None:
        inside &= key <= bound("high")
    return F.coalesce(inside, F.lit(False))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever written to path."""
    return bool(_records(spark, path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    records = _records(spark, path)
    if not records:
        raise ValueError(f"no table at {path}")
    parts = []
    for i, record in enumerate(records):
        rows = spark.read.parquet(f"{path}/{record['rows']}")
        kind = rows.schema[record["key"]].dataType.simpleString()
        parts.append(rows.where(~reduce(Column.__or__, (_replaced(later, kind) for later in records[i + 1:]), F.lit(False))))
    return reduce(DataFrame.unionByName, parts)


def replace(spark: SparkSession, path: str, rows: DataFrame, key: str, low: dt.date | dt.datetime | None = None,
            high: dt.date | dt.datetime | None = None) -> None:
    """Replace the rows whose key lies in [low, high] by the given ones.

    A bound that is None leaves its side open. Without either, the whole table
    is replaced, rows with a NULL key included. ``rows`` may be computed from
    the table itself.
    """
    records = _records(spark, path)
    if len(records) >= MERGE_AFTER and (low is not None or high is not None):
        _add(spark, path, read(spark, path), key, None, None, records[-1]["number"] + 1)
        records = _records(spark, path)
    _add(spark, path, rows, key, low, high, records[-1]["number"] + 1 if records else 0)


def _add(spark: SparkSession, path: str, rows: DataFrame, key: str, low, high, number: int) -> None:
    name = f"rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{name}")
    bounds = [None if bound is None else bound.isoformat() for bound in (low, high)]
    spark.createDataFrame([(number, name, key, *bounds)], RECORD).coalesce(1).write.mode("append").parquet(f"{path}/layers")
