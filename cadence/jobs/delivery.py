"""Entry points for the delivery reports: failures, restores, release contents and gaps, reviews and open work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.marts import bridge
from cadence.plans import delivery, ingest
from cadence.session import prepare
from cadence.sources import tables


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, folder, name)


def change_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of releases followed within a day by a revert or hotfix in the same repository."""
    return delivery.change_failure_rate(_table(spark, folder, "pull_requests"), _table(spark, folder, "fixes"))


def time_to_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly time from a faulty release to the revert or hotfix that mended it."""
    return delivery.time_to_restore(_table(spark, folder, "pull_requests"), _table(spark, folder, "fixes"))


def delivery_scorecard_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly lead time, release frequency, change failure rate and time to restore of each allow-listed team."""
    return delivery.delivery_scorecard_by_team(_table(spark, folder, "pull_requests"), _table(spark, folder, "fixes"), bridge(spark, folder))


def open_pull_requests_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number and age of pull requests still open in each allow-listed team."""
    return delivery.open_pull_requests_by_team(_table(spark, folder, "pull_requests"), bridge(spark, folder))


def release_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What each release shipped, and how long it waited."""
    return delivery.release_contents(_table(spark, folder, "pull_requests"))


def commit_to_release_time_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly time from first commit to release in each allow-listed team."""
    return delivery.commit_to_release_time_by_team(_table(spark, folder, "pull_requests"), bridge(spark, folder))


def release_train_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without any release per team, between its first and last release."""
    return delivery.release_train_gaps(_table(spark, folder, "pull_requests"), bridge(spark, folder))


def review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month, the median wait for a first review and the median time from there to the merge."""
    return delivery.review_turnaround(_table(spark, folder, "pull_requests"), _table(spark, folder, "pr_reviews"), bridge(spark, folder))


def repository_ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each team owned each repository, from successive team listings."""
    return ingest.repository_ownership_history(_table(spark, folder, "team_pages"))


def lead_time_by_owner_at_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lead time per allow-listed team, over the pull requests whose repository it owned when they merged."""
    return delivery.lead_time_by_owner_at_merge(
        _table(spark, folder, "pull_requests"), _table(spark, folder, "team_pages"), _table(spark, folder, "teams_to_show"))


def review_wait_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly wait for a first review per team, with unreviewed pull requests counted as waits cut short."""
    return delivery.review_wait_estimate(_table(spark, folder, "pull_requests"), _table(spark, folder, "pr_reviews"), bridge(spark, folder))
