"""Keeping the five stored metric tables up to date with the pull requests.

A load replaces the pull requests of a merge-time range. That changes the
windows of the range's own days and of the lookback after them. It may also
move the last day of a series, on which dates before the range can depend.
Only those dates are computed again, from the days that their windows hold, and
only they are written (see ``sources.layers``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import is_human, utc_day
from cadence.operators.teams import attach_teams
from cadence.plans import marts
from cadence.sources import layers
from cadence.sources.store import to_instant

DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class Series:
    """A daily series.

    ``build`` takes pull requests, the bridge, and the first and last date to
    report. The last merge day among the rows of ``ended_by`` ends the series;
    without it, a given day does.
    """

    build: Callable[[DataFrame, DataFrame, dt.date | None, dt.date | None], DataFrame]
    ended_by: Callable[[DataFrame, DataFrame], DataFrame] | None = None


SERIES = {
    "process_time_history": Series(
        lambda prs, bridge, since, until: marts.process_time_history(prs, since=since, until=until), lambda prs, bridge: prs.where(is_human())),
    "process_time_history_by_team_name": Series(
        lambda prs, bridge, since, until: marts.process_time_history_by_team_name(prs, bridge, since, until),
        lambda prs, bridge: attach_teams(prs.where(is_human()), bridge)),
    "deploy_count": Series(lambda prs, bridge, since, until: marts.deploy_count(prs, until, since=since)),
    "deploy_count_by_team_name": Series(lambda prs, bridge, since, until: marts.deploy_count_by_team_name(prs, bridge, until, since=since)),
}
ROWS = "process_time_by_team_name"  # one row per pull request and team, no series


def store_metrics(spark: SparkSession, prs: DataFrame, bridge: DataFrame, as_of: dt.date, path: str, names: tuple[str, ...] = (*SERIES, ROWS)) -> None:
    """Build metric tables whole, each in a folder of its name under path."""
    for name in names:
        if name == ROWS:
            layers.replace(spark, f"{path}/{name}", marts.process_time_by_team_name(prs, bridge), "mergedAt")
        else:
            _store_series(spark, f"{path}/{name}", SERIES[name].build(prs, bridge, None, None if SERIES[name].ended_by else as_of))


def _store_series(spark: SparkSession, table: str, rows: DataFrame, low: dt.date | None = None, high: dt.date | None = None) -> None:
    """Store dates of a series, in no order: Spark computes rows twice to sort them, once for a sample."""
    layers.replace(spark, table, rows.hint("rebalance"), "date", low, high)


def merged_on(prs: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """The pull requests merged on the UTC days from first to last; the condition reaches the scan."""
    midnight = lambda day: F.lit(to_instant(day).isoformat()).cast("timestamp")
    rows = prs.where(F.col("mergedAt") >= midnight(first))
    return rows if last is None else rows.where(F.col("mergedAt") < midnight(last + DAY))


def _last_day(rows: DataFrame, recent: dt.date) -> dt.date | None:
    """The last merge day; days before ``recent`` are looked at only if no later one has a row."""
    last = lambda df: df.agg(F.max(utc_day("mergedAt"))).first()[0]
    return last(merged_on(rows, recent)) or last(rows)


def refresh_metrics(spark: SparkSession, prs: DataFrame, bridge: DataFrame, start, end, as_of: dt.date, path: str,
                    names: tuple[str, ...] = (*SERIES, ROWS)) -> dict[str, tuple]:
    """Bring the stored metric tables up to date after the rows merged in [start, end] were replaced.

    Args:
        prs: the pull requests as they are now.
        bridge: the teams' repositories, the same as when the tables were built.
        as_of: the last day of the release series; it may differ from the one before.
        names: the tables to bring up to date.

    Returns:
        For each table, the first and last key that was written again; None is an open end.
    """
    start, end = to_instant(start), to_instant(end)
    if start > end:
        return {}
    first, last = start.date(), end.date() + marts.LOOKBACK_DAYS * DAY
    written = {}
    for name in names:
        table = f"{path}/{name}"
        if name == ROWS:
            inside = prs.where(F.col("mergedAt").between(*(F.lit(t.isoformat()).cast("timestamp") for t in (start, end))))
            layers.replace(spark, table, marts.process_time_by_team_name(inside, bridge), "mergedAt", start, end)
            written[name] = (start, end)
            continue
        series = SERIES[name]
        ended = layers.read(spark, table).agg(F.max("date")).first()[0]
        ends = as_of if series.ended_by is None else _last_day(series.ended_by(prs, bridge), first)
        if ended is None or ends is None:
            # Nothing tells where the series stood, or no row is left to make one.
            low = high = None
            fresh = series.build(prs, bridge, None, ends)
        else:
            # A date is affected by the load, or lies between the old end and the new one.
            low, high = (first, last) if ended == ends else (min(first, ended + DAY, ends + DAY), max(last, ended, ends))
            until = min(high, ends)
            fresh = series.build(merged_on(prs, low - marts.LOOKBACK_DAYS * DAY, until), bridge, low, until)
        _store_series(spark, table, fresh, low, high)
        written[name] = (low, high)
    return written
