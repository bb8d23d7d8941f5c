"""Entry points for the delivery marts and the team bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import teams as team_ops
from cadence.plans import marts
from cadence.session import prepare
from cadence.sources import tables


def bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The team-to-repository pairs of the allow-listed teams of ``folder``."""
    return team_ops.teams_repositories_relation(tables.teams(spark, folder), tables.teams_to_show(spark, folder))


def teams_repositories_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories of each allow-listed team: (teamName, repositoryNameWithOwner)."""
    prepare(spark)
    return bridge(spark, folder)


def flatten_team_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team and listed repository, for every stored team."""
    prepare(spark)
    return team_ops.flatten_team_repositories(tables.teams(spark, folder))


def process_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trailing count and median lead time of pull requests by human authors."""
    prepare(spark)
    return marts.process_time_history(tables.pull_requests(spark, folder))


def deploy_count(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily trailing count and median lead time of releases, up to as_of (default today)."""
    prepare(spark)
    return marts.deploy_count(tables.pull_requests(spark, folder), as_of)


def process_time_by_team_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each human-authored pull request once per allow-listed team owning its repository."""
    prepare(spark)
    return marts.process_time_by_team_name(tables.pull_requests(spark, folder), bridge(spark, folder))


def process_time_history_by_team_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, daily 28-day and 7-day trailing counts and quartiles of whole-hour lead time."""
    prepare(spark)
    return marts.process_time_history_by_team_name(tables.pull_requests(spark, folder), bridge(spark, folder))


def deploy_count_by_team_name(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per team, daily trailing release count and median whole-hour lead time, up to as_of."""
    prepare(spark)
    return marts.deploy_count_by_team_name(tables.pull_requests(spark, folder), bridge(spark, folder), as_of)
