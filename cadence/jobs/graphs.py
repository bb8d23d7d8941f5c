"""Entry points for the ownership and contribution graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import graphs
from cadence.session import prepare
from cadence.sources import tables


def team_repository_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Teams joined through shared repositories, directly or through other teams."""
    prepare(spark)
    return graphs.team_repository_clusters(tables.teams(spark, folder))


def contributor_repository_components(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories grouped into components joined by shared human contributors."""
    prepare(spark)
    return graphs.contributor_repository_components(tables.pull_requests(spark, folder))


def reviewer_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the organisation's work waits for each person's reviews."""
    prepare(spark)
    return graphs.reviewer_bottlenecks(tables.pull_requests(spark, folder), tables.read_table(spark, folder, "pr_reviews"))
