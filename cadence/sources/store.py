"""Writing the stored pull-request table.

The table is Parquet partitioned by UTC merge month (``merge_month`` =
'YYYY-MM'), so a load that replaces a merge-time range rewrites only the
months the range touches, and reads of a range prune the other months.

Every rewrite first computes its replacement into a new staging folder
(under the session's ``spark.checkpoint.dir``), so a failure while reading
pages or computing rows leaves the table as it was. The staged rows then
replace the touched months with a dynamic partition overwrite; a month
left without rows is overwritten with an empty frame. One writer per table
is assumed; the swap is not atomic across months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import utc_day
from cadence.schemas import PULL_REQUEST_COLUMNS, PULL_REQUEST_SCHEMA, conform
from cadence.session import new_work_dir

PARTITION = "merge_month"


def merge_month(ts: str | Column = "mergedAt") -> Column:
    """The partition of a row; rows without a merge time have one of their own."""
    return F.coalesce(F.date_format(utc_day(ts), "yyyy-MM"), F.lit("none"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_stored(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a stored pull-request table (partitioned or not) as the 15 declared columns."""
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    return conform(reader.parquet(path), PULL_REQUEST_SCHEMA)


def write_stored(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as a stored table partitioned by merge month.

    Rows are rebalanced by month first, so a month gets as many files as its
    size asks for and not one from every task.
    """
    rows = df.withColumn(PARTITION, merge_month()).hint("rebalance", F.col(PARTITION))
    rows.write.mode(mode).partitionBy(PARTITION).parquet(path)


def _months(start: dt.datetime, end: dt.datetime) -> tuple[str, str]:
    return f"{start.year:04d}-{start.month:02d}", f"{end.year:04d}-{end.month:02d}"


def to_instant(value) -> dt.datetime:
    """Parse an ISO-8601 instant (or date, taken as UTC midnight) to an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def read_staged(spark: SparkSession, staged_path: str, schema=PULL_REQUEST_SCHEMA) -> DataFrame:
    """Read a staging folder written by write_stored, empty or not."""
    from pyspark.sql.types import StringType, StructField, StructType

    full = StructType(list(schema.fields) + [StructField(PARTITION, StringType(), True)])
    return spark.read.schema(full).parquet(staged_path)


def _swap(spark: SparkSession, path: str, staged_path: str, months_before: set[str], schema) -> None:
    staged = read_staged(spark, staged_path, schema)
    months_after = {r[0] for r in staged.select(PARTITION).distinct().collect()}
    if months_after:
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
    for month in sorted(months_before - months_after):
        # The month lost all its rows: overwrite its partition with an empty frame.
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{PARTITION}={month}")


def outside_range(rows: DataFrame, start, end) -> DataFrame:
    """The rows not merged in [start, end], those without a merge time among them."""
    merged = F.col("mergedAt")
    return rows.where(merged.isNull() | (merged < _ts(to_instant(start))) | (merged > _ts(to_instant(end))))


def replace_range(spark: SparkSession, path: str, batch: DataFrame, start, end) -> DataFrame:
    """Replace the rows merged in [start, end] (both inclusive) with ``batch``.

    Rows without a merge time and rows outside the range are kept with their
    duplicates. ``batch`` must hold only rows merged within the range. With
    start after end nothing changes. Creates the table when it is absent.
    Returns the table read back.
    """
    lo, hi = to_instant(start), to_instant(end)
    if lo > hi:
        return read_stored(spark, path)
    batch = batch.select(*PULL_REQUEST_COLUMNS)
    if not path_exists(spark, path):
        stage = new_work_dir(spark, "stage-range")
        write_stored(batch, stage)
        write_stored(read_staged(spark, stage).drop(PARTITION), path)
        return read_stored(spark, path)
    _rewrite(spark, path, batch, *_months(lo, hi), kept=lambda rows: outside_range(rows, lo, hi))
    return read_stored(spark, path)


def _rewrite(spark: SparkSession, path: str, batch: DataFrame, first: str, last: str, kept: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the months from first to last: the rows that ``kept`` leaves of them, and the batch."""
    touched = spark.read.parquet(path).where(F.col(PARTITION).between(first, last))
    months_before = {r[0] for r in touched.select(PARTITION).distinct().collect()}
    stage = new_work_dir(spark, "stage-range")
    write_stored(conform(kept(touched), PULL_REQUEST_SCHEMA).unionByName(batch), stage)
    _swap(spark, path, stage, months_before, PULL_REQUEST_SCHEMA)


def within_days(days: list[dt.date]) -> Column:
    """Whether a row was merged on one of the UTC days, or at the midnight that ends one."""
    day = utc_day("mergedAt")
    midnight = F.unix_micros("mergedAt") % 86_400_000_000 == 0
    return F.coalesce(day.isin(days) | (midnight & F.date_sub(day, 1).isin(days)), F.lit(False))


def replace_days(spark: SparkSession, path: str, batch: DataFrame, days: list[dt.date]) -> DataFrame:
    """Replace the rows merged on the given UTC days, both midnights included, in one rewrite of their months."""
    ends = [min(days), max(days) + dt.timedelta(days=1)]
    _rewrite(spark, path, batch.select(*PULL_REQUEST_COLUMNS), *(d.strftime("%Y-%m") for d in ends),
             kept=lambda rows: rows.where(~within_days(days)))
    return read_stored(spark, path)


def upsert_by_id(spark: SparkSession, path: str, fetched: DataFrame) -> DataFrame:
    """Replace every stored copy of each fetched id by its one fetched row; add new ids.

    Only months holding a stored copy of a fetched id, or receiving a
    fetched row, are rewritten. Finding them reads just ``id`` and the
    partition column of the table.
    """
    fetched = fetched.select(*PULL_REQUEST_COLUMNS)
    stage = new_work_dir(spark, "stage-upsert")
    if not path_exists(spark, path):
        write_stored(fetched, stage)
        write_stored(read_staged(spark, stage).drop(PARTITION), path)
        return read_stored(spark, path)
    current = spark.read.parquet(path)
    ids = fetched.select(F.col("id").alias("_id")).distinct()
    hit = current.select("id", PARTITION).join(ids, F.col("id") == F.col("_id"), "left_semi")
    new_months = fetched.select(merge_month().alias(PARTITION))
    months = {r[0] for r in hit.select(PARTITION).union(new_months).distinct().collect()}
    months_before = {r[0] for r in current.select(PARTITION).distinct().collect()} & months
    touched = current.where(F.col(PARTITION).isin(sorted(m for m in months if m is not None)))
    survivors = conform(touched.join(ids, F.col("id") == F.col("_id"), "left_anti"), PULL_REQUEST_SCHEMA)
    write_stored(survivors.unionByName(fetched), stage)
    _swap(spark, path, stage, months_before, PULL_REQUEST_SCHEMA)
    return read_stored(spark, path)


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append rows whose schema may add fields (top level or nested) to the table.

    A field the table already has must keep its type; a change is rejected
    before anything is written. Older rows read added fields as NULL.
    """
    current = spark.read.option("mergeSchema", "true").parquet(path)
    _check_compatible(current.schema, batch.schema, "")
    stage = new_work_dir(spark, "stage-append")
    batch.withColumn(PARTITION, merge_month()).write.parquet(stage)
    spark.read.parquet(stage).write.mode("append").partitionBy(PARTITION).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).drop(PARTITION)


def _check_compatible(old, new, prefix: str) -> None:
    from pyspark.sql.types import ArrayType, StructType

    olds = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name not in olds:
            continue
        a, b = olds[f.name], f.dataType
        name = prefix + f.name
        if isinstance(a, StructType) and isinstance(b, StructType):
            _check_compatible(a, b, name + ".")
        elif isinstance(a, ArrayType) and isinstance(b, ArrayType) and isinstance(a.elementType, StructType) \
                and isinstance(b.elementType, StructType):
            _check_compatible(a.elementType, b.elementType, name + "[].")
        elif a != b:
            raise ValueError(f"field {name} changes type from {a.simpleString()} to {b.simpleString()}")
