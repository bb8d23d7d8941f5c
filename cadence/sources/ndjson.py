"""Newline-delimited JSON export and load of pull requests.

Files are UTF-8, one JSON object per line, with times written as ISO-8601
UTC instants to the microsecond. NULL fields are written as JSON null, so
a reader inferring types still sees every column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import PULL_REQUEST_COLUMNS, PULL_REQUEST_SCHEMA, conform
from cadence.session import new_work_dir
from cadence.sources.store import path_exists

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_ndjson(df: DataFrame, path: str) -> None:
    """Write rows as a folder of NDJSON part files."""
    (
        df.select(*PULL_REQUEST_COLUMNS)
        .write.mode("overwrite")
        .option("timestampFormat", ISO_INSTANT)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_ndjson(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read NDJSON pull requests, failing on any unparsable line.

    With ``infer`` the field types come from the files (ISO instants become
    timestamps); otherwise the declared schema is applied.
    """
    reader = spark.read.option("mode", "FAILFAST").option("timestampFormat", ISO_INSTANT)
    if infer:
        reader = reader.option("inferTimestamp", "true").option("prefersDecimal", "false")
    else:
        reader = reader.schema(PULL_REQUEST_SCHEMA)
    return reader.json(path)


def load_ndjson_append(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Append NDJSON files to a Parquet table, creating it when absent.

    The files are parsed completely into a staging folder first, so an
    unparsable line fails the run before the target is touched. Loading no
    rows leaves the target unchanged.
    """
    try:
        loaded = read_ndjson(spark, files, infer=True)
    except AnalysisException as err:
        # No file holds a line: an empty batch.
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        loaded = None
    if loaded is None or not loaded.columns:
        if path_exists(spark, target):
            return conform(spark.read.parquet(target), PULL_REQUEST_SCHEMA)
        return spark.createDataFrame([], PULL_REQUEST_SCHEMA)
    rows = conform(loaded, PULL_REQUEST_SCHEMA)
    stage = new_work_dir(spark, "stage-ndjson")
    rows.write.parquet(stage)
    staged = spark.read.schema(PULL_REQUEST_SCHEMA).parquet(stage)
    mode = "append" if path_exists(spark, target) else "overwrite"
    staged.write.mode(mode).parquet(target)
    return conform(spark.read.parquet(target), PULL_REQUEST_SCHEMA)
