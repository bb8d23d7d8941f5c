"""Entry points that keep the metric tables between loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs import ingest, marts
from cadence.plans import refresh
from cadence.session import new_work_dir, prepare
from cadence.sources import layers, tables
from cadence.sources.store import to_instant


def refresh_metric_tables(spark: SparkSession, folder: str, start: str = "2024-12-01T00:00:00Z", end: str = "2025-01-01T00:00:00Z",
                          org: str = ingest.DEFAULT_ORG, work: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Load a merge-time range and bring the five stored metric tables up to date.

    The pull requests and the metric tables are kept under ``work``, a new
    location by default; absent ones are first made from the stored pull
    requests. Only the dates and rows that the load can affect are computed
    and written. The release series end at ``as_of``, by default the UTC date
    of ``end``. A call that was stopped is repeated with the same range.
    Returns the stored organisation-wide lead-time series, newest date first.
    """
    prepare(spark)
    work, as_of = work or new_work_dir(spark, "metrics"), as_of or to_instant(end).date()
    bridge = marts.bridge(spark, folder)
    if not layers.exists(spark, f"{work}/{refresh.ROWS}"):
        refresh.store_metrics(spark, tables.pull_requests(spark, folder), bridge, as_of, work)
    prs = ingest.import_pull_requests(spark, folder, start, end, org, table=f"{work}/pull_requests")
    refresh.refresh_metrics(spark, prs, bridge, start, end, as_of, work)
    return layers.read(spark, f"{work}/process_time_history").orderBy(F.desc("date"))
