"""Entry points for lead time over the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.marts import bridge
from cadence.plans import trends
from cadence.session import new_work_dir, prepare
from cadence.sources import tables
from cadence.sources.store import path_exists


def lead_time_confidence_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly median lead time per allow-listed team with a 95 % confidence interval."""
    prepare(spark)
    return trends.lead_time_confidence_by_team(tables.pull_requests(spark, folder), bridge(spark, folder))


def team_lead_time_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady lead time in the history of each allow-listed team."""
    prepare(spark)
    return trends.team_lead_time_shifts(tables.pull_requests(spark, folder), bridge(spark, folder))


def lead_time_rollup(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Lead time of organisation, teams and repositories by month, quarter and year.

    Daily summaries are stored at ``summaries``, or at a new location. If that
    place already holds some, they answer alone and no pull request is read.
    """
    prepare(spark)
    summaries = summaries or new_work_dir(spark, "daily-lead-time")
    if not path_exists(spark, summaries):
        trends.daily_lead_time(tables.pull_requests(spark, folder), bridge(spark, folder)).write.parquet(summaries)
    return trends.lead_time_rollup(spark.read.parquet(summaries))
