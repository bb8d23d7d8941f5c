"""Entry points for the learned views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.marts import bridge
from cadence.plans import models
from cadence.session import prepare
from cadence.sources import tables


def bot_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per login: known type, probability of being automation, and whether the bot filter misses it."""
    prepare(spark)
    return models.bot_author_classifier(tables.pull_requests(spark, folder))


def lead_time_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted lead time of the latest merges from a model trained on the earlier ones."""
    prepare(spark)
    return models.lead_time_regression(tables.pull_requests(spark, folder))


def lead_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per allow-listed team: 28-day median lead time and release count forecast weeks ahead."""
    prepare(spark)
    return models.lead_time_forecast(tables.pull_requests(spark, folder), bridge(spark, folder))
