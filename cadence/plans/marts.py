"""The five delivery marts and the team detail they build on.

Organisation marts take percentiles of lead seconds and then divide by
3600; team marts truncate each pull request to whole hours first. Process
marts (lead time) keep human authors and run to the last merge day;
deploy marts (release frequency) keep releases, bots included, and run to
a given day. All series come newest date first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import is_human, is_release, lead_hours, lead_seconds, utc_day
from cadence.operators.rolling import rolling_stats
from cadence.operators.teams import attach_teams
from cadence.schemas import PULL_REQUEST_COLUMNS

LOOKBACK_DAYS = 28
SHORT_LOOKBACK_DAYS = 7
QUARTILES = (0.25, 0.5, 0.75)
HOUR = 3600  # seconds


def _as_of(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def _date(day: dt.date | None) -> Column | None:
    return None if day is None else F.lit(day)


def process_time_history(prs: DataFrame, lookback: int = LOOKBACK_DAYS, since: dt.date | None = None,
                         until: dt.date | None = None) -> DataFrame:
    """Daily trailing count and median lead time of pull requests by human authors.

    ``since`` and ``until`` are the first and last date reported, here and in
    the other series; by default, those of the merges. For whole windows, prs
    must reach back as far as the lookback before ``since``.
    """
    rows = prs.where(is_human()).select(utc_day("mergedAt").alias("day"), lead_seconds().alias("lead"))
    stats = rolling_stats(rows, "day", "lead", lookbacks=[lookback], percentiles=[0.5], start_day=_date(since), end_day=_date(until), bucket=HOUR)
    return stats.select(
        "date",
        F.col(f"count_{lookback}").alias("pr_count"),
        (F.col(f"pct_{lookback}")[0] / F.lit(3600.0)).alias("process_time_hour_median"),
    ).orderBy(F.desc("date"))


def deploy_count(prs: DataFrame, as_of: dt.date | str | Column | None = None,
                 lookback: int = LOOKBACK_DAYS, since: dt.date | None = None) -> DataFrame:
    """Daily trailing count and median lead time of releases, up to as_of (default today)."""
    rows = prs.where(is_release()).select(utc_day("mergedAt").alias("day"), lead_seconds().alias("lead"))
    stats = rolling_stats(rows, "day", "lead", lookbacks=[lookback], percentiles=[0.5], end_day=_as_of(as_of),
                          start_day=_date(since), bucket=HOUR)
    return stats.select(
        "date",
        F.col(f"count_{lookback}").alias("deploy_count"),
        (F.col(f"pct_{lookback}")[0] / F.lit(3600.0)).alias("time_to_deploy_hour_median"),
    ).orderBy(F.desc("date"))


def process_time_by_team_name(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each human-authored pull request once per allow-listed team owning its repository."""
    paired = attach_teams(prs.where(is_human()), bridge)
    return paired.select("teamName", lead_hours().alias("process_time_hour"), *PULL_REQUEST_COLUMNS)


def process_time_history_by_team_name(prs: DataFrame, bridge: DataFrame, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Per team, daily 28-day and 7-day trailing counts and quartiles of whole-hour lead time.

    A team-day appears only when its 7-day window holds a row. The series
    ends at the last merge day over all teams.
    """
    paired = attach_teams(prs.where(is_human()), bridge).select(
        "teamName", utc_day("mergedAt").alias("day"), lead_hours().alias("hours")
    )
    long_, short = LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
    stats = rolling_stats(paired, "day", "hours", keys=["teamName"], lookbacks=[short, long_],
                          percentiles=QUARTILES, start_day=_date(since), end_day=_date(until), require_rows_in=short)
    return stats.select(
        "date",
        "teamName",
        F.col(f"count_{long_}").alias("pr_count"),
        F.col(f"pct_{long_}")[1].alias("time_to_merge_hours_median"),
        F.col(f"pct_{long_}")[0].alias("time_to_merge_hours_25pctile"),
        F.col(f"pct_{long_}")[2].alias("time_to_merge_hours_75pctile"),
        F.col(f"count_{short}").alias("pr_count_7d"),
        F.col(f"pct_{short}")[1].alias("time_to_merge_hours_7d_median"),
        F.col(f"pct_{short}")[0].alias("time_to_merge_hours_7d_25pctile"),
        F.col(f"pct_{short}")[2].alias("time_to_merge_hours_7d_75pctile"),
    ).orderBy(F.desc("date"), "teamName")


def deploy_count_by_team_name(prs: DataFrame, bridge: DataFrame,
                              as_of: dt.date | str | Column | None = None,
                              lookback: int = LOOKBACK_DAYS, since: dt.date | None = None) -> DataFrame:
    """Per team, daily trailing release count and median whole-hour lead time, up to as_of."""
    paired = attach_teams(prs.where(is_release()), bridge).select(
        "teamName", utc_day("mergedAt").alias("day"), lead_hours().alias("hours")
    )
    stats = rolling_stats(paired, "day", "hours", keys=["teamName"], lookbacks=[lookback],
                          percentiles=[0.5], end_day=_as_of(as_of), start_day=_date(since))
    median = F.col(f"pct_{lookback}")[0]
    return stats.select(
        "date",
        "teamName",
        F.col(f"count_{lookback}").alias("deploy_count"),
        median.alias("process_time_hours_median"),
        median.alias("time_to_merge_hours_median"),
    ).orderBy(F.desc("date"), "teamName")


# DuckDB statements of the same results, over tables registered under their
# names. They use a calendar and a range join rather than the expansion, so
# they check the plans above independently.

_HUMAN = "author.typename IS NOT NULL AND author.typename <> 'Bot'"
_DAY = "CAST(timezone('UTC', mergedAt) AS DATE)"
_SECONDS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 1000000.0) AS BIGINT)"
_HOURS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 3600000000.0) AS BIGINT)"
_RELEASE = (
    "baseRefName IN ('main', 'master') AND (starts_with(title, 'Release ') "
    "OR starts_with(title, '【リリース】') OR list_contains(labelNames, 'Release') "
    "OR list_contains(labelNames, 'release'))"
)
BRIDGE_SQL = """
SELECT name AS teamName,
       unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) AS repositoryNameWithOwner
FROM teams WHERE name IN (SELECT teamName FROM teams_to_show)
"""

PROCESS_TIME_HISTORY_SQL = f"""
WITH input AS (SELECT {_DAY} AS day, {_SECONDS} AS lead FROM pull_requests WHERE {_HUMAN}),
bounds AS (SELECT min(day) AS s, max(day) AS e FROM input),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT c.date, count(*) AS pr_count, quantile_cont(i.lead, 0.5) / 3600.0 AS process_time_hour_median
FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date
GROUP BY c.date ORDER BY c.date DESC
"""

DEPLOY_COUNT_SQL = f"""
WITH input AS (SELECT {_DAY} AS day, {_SECONDS} AS lead FROM pull_requests WHERE {_RELEASE}),
bounds AS (SELECT min(day) AS s, current_date AS e FROM input),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds WHERE s <= e)
SELECT c.date, count(*) AS deploy_count, quantile_cont(i.lead, 0.5) / 3600.0 AS time_to_deploy_hour_median
FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date
GROUP BY c.date ORDER BY c.date DESC
"""

PROCESS_TIME_BY_TEAM_NAME_SQL = f"""
WITH bridge AS ({BRIDGE_SQL})
SELECT b.teamName, {_HOURS} AS process_time_hour,
       id, title, author, url, createdAt, mergedAt, additions, deletions, firstCommittedAt, number,
       repository, baseRefName, headRefName, reviews, labelNames
FROM pull_requests p JOIN bridge b ON p.repository.nameWithOwner = b.repositoryNameWithOwner
WHERE {_HUMAN}
"""

PROCESS_TIME_HISTORY_BY_TEAM_NAME_SQL = f"""
WITH bridge AS ({BRIDGE_SQL}),
input AS (
  SELECT b.teamName, {_DAY} AS day, {_HOURS} AS hours
  FROM pull_requests p JOIN bridge b ON p.repository.nameWithOwner = b.repositoryNameWithOwner
  WHERE {_HUMAN}),
bounds AS (SELECT min(day) AS s, max(day) AS e FROM input),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
w28 AS (
  SELECT c.date, i.teamName, count(*) AS pr_count,
         quantile_cont(i.hours, 0.5) AS time_to_merge_hours_median,
         quantile_cont(i.hours, 0.25) AS time_to_merge_hours_25pctile,
         quantile_cont(i.hours, 0.75) AS time_to_merge_hours_75pctile
  FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date GROUP BY c.date, i.teamName),
w7 AS (
  SELECT c.date, i.teamName, count(*) AS pr_count_7d,
         quantile_cont(i.hours, 0.5) AS time_to_merge_hours_7d_median,
         quantile_cont(i.hours, 0.25) AS time_to_merge_hours_7d_25pctile,
         quantile_cont(i.hours, 0.75) AS time_to_merge_hours_7d_75pctile
  FROM cal c JOIN input i ON i.day BETWEEN c.date - 7 AND c.date GROUP BY c.date, i.teamName)
SELECT w28.date, w28.teamName, pr_count, time_to_merge_hours_median, time_to_merge_hours_25pctile,
       time_to_merge_hours_75pctile, pr_count_7d, time_to_merge_hours_7d_median,
       time_to_merge_hours_7d_25pctile, time_to_merge_hours_7d_75pctile
FROM w28 JOIN w7 USING (date, teamName)
ORDER BY date DESC, teamName
"""

DEPLOY_COUNT_BY_TEAM_NAME_SQL = f"""
WITH bridge AS ({BRIDGE_SQL}),
input AS (
  SELECT b.teamName, {_DAY} AS day, {_HOURS} AS hours
  FROM pull_requests p JOIN bridge b ON p.repository.nameWithOwner = b.repositoryNameWithOwner
  WHERE {_RELEASE}),
bounds AS (SELECT min(day) AS s, current_date AS e FROM input),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds WHERE s <= e)
SELECT c.date, i.teamName, count(*) AS deploy_count,
       quantile_cont(i.hours, 0.5) AS process_time_hours_median,
       quantile_cont(i.hours, 0.5) AS time_to_merge_hours_median
FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date
GROUP BY c.date, i.teamName ORDER BY c.date DESC, i.teamName
"""

TEAMS_REPOSITORIES_RELATION_SQL = BRIDGE_SQL
