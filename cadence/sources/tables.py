"""Reading the stored tables of a folder.

Tables live as Parquet under ``{folder}/{name}.parquet`` (a file or a folder
of part files). Known tables are conformed to their declared schema, so
later plans can rely on column types; column pruning and filter pushdown
still reach the Parquet scan because conforming is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas

DECLARED = {
    "pull_requests": schemas.PULL_REQUEST_SCHEMA,
    "pull_requests_reindex": schemas.PULL_REQUEST_SCHEMA,
    "teams": schemas.TEAM_SCHEMA,
    "pr_pages": schemas.PR_PAGES_SCHEMA,
    "team_pages": schemas.TEAM_PAGES_SCHEMA,
    "import_runs": schemas.IMPORT_RUNS_SCHEMA,
    "fixes": schemas.FIXES_SCHEMA,
    "pr_reviews": schemas.PR_REVIEWS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, conformed to its declared schema when it has one."""
    df = spark.read.parquet(table_path(folder, name))
    schema = DECLARED.get(name)
    return schemas.conform(df, schema) if schema is not None else df


def pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pull_requests")


def teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "teams")


def teams_to_show(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "teams_to_show").select("teamName")


def pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pr_pages")


def team_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_pages")


def import_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "import_runs")
