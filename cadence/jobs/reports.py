"""Entry points for the lead-time, release, ownership and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.marts import bridge
from cadence.plans import reports
from cadence.session import prepare
from cadence.sources import tables


def _prs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.pull_requests(spark, folder)


def lead_time_per_pull_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored row: UTC merge day and lead time in seconds, whole and fractional hours."""
    return reports.lead_time_per_pull_request(_prs(spark, folder))


def release_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every release row with what matched it (title, label or both)."""
    return reports.release_log(_prs(spark, folder))


def lead_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose lead time is unmeasurable (no first commit) or negative."""
    return reports.lead_time_anomalies(_prs(spark, folder))


def release_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that look like releases under loose matching but fail the exact rule."""
    return reports.release_near_misses(_prs(spark, folder))


def cap_label_lists(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """First n labels of each row and how many were dropped."""
    return reports.cap_label_lists(_prs(spark, folder), n)


def cap_team_repositories(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """First n repository names of each team and how many were dropped."""
    prepare(spark)
    return reports.cap_team_repositories(tables.teams(spark, folder), n)


def daily_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, human rows and releases per UTC merge day."""
    return reports.daily_merge_counts(_prs(spark, folder))


def coding_and_review_time(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly medians of coding time (first commit to opening) and review time (opening to merge)."""
    return reports.coding_and_review_time(_prs(spark, folder))


def lead_time_by_pr_size(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper-quartile lead time by change-size class."""
    return reports.lead_time_by_pr_size(_prs(spark, folder))


def review_count_vs_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Median lead time by number of reviews received."""
    return reports.review_count_vs_lead_time(_prs(spark, folder))


def lead_time_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per human author: rows, distinct repositories, median and p90 whole-hour lead time."""
    return reports.lead_time_by_author(_prs(spark, folder))


def time_between_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: releases, median and longest gap between consecutive release instants."""
    return reports.time_between_releases(_prs(spark, folder))


def first_time_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Each human author's first merge: when, where, and its month."""
    return reports.first_time_contributors(_prs(spark, folder))


def repository_leaderboard_monthly(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k repositories with most merged rows in each month."""
    return reports.repository_leaderboard_monthly(_prs(spark, folder), k)


def bot_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows, bot rows, rows without author, and the bot share."""
    return reports.bot_share_by_month(_prs(spark, folder))


def base_branch_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and release-titled rows per repository and exact target branch."""
    return reports.base_branch_breakdown(_prs(spark, folder))


def label_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying each exact label text per month (all labels, uncapped)."""
    return reports.label_usage_monthly(_prs(spark, folder))


def org_delivery_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly human merges, their median lead time, releases and release days."""
    return reports.org_delivery_summary_monthly(_prs(spark, folder))


def release_frequency_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Releases per UTC week (Monday start), empty weeks included as zeros."""
    return reports.release_frequency_weekly(_prs(spark, folder))


def rolling_pr_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 28-day trailing count and quartiles of change size for human authors."""
    return reports.rolling_pr_size_percentiles(_prs(spark, folder))


def rolling_lead_time_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, daily 28-day trailing count and median whole-hour lead time."""
    return reports.rolling_lead_time_by_repository(_prs(spark, folder))


def process_time_history_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation-wide daily 28-day and 7-day counts and quartiles of whole-hour lead time."""
    return reports.process_time_history_quartiles(_prs(spark, folder))


def approx_process_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 28-day count (exact) and median lead time (bounded rank error)."""
    return reports.approx_process_time_history(_prs(spark, folder))


def approx_lead_time_quantiles_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: exact rows and sketched p50, p90, p99 lead time in hours."""
    return reports.approx_lead_time_quantiles_by_repository(_prs(spark, folder))


def approx_process_time_history_by_team_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, daily 28-day and 7-day exact counts and sketched quartiles of whole-hour lead time."""
    return reports.approx_process_time_history_by_team_name(_prs(spark, folder), bridge(spark, folder))


def approx_distinct_authors_by_team_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct human authors per team and month: a sketch, exact for small groups."""
    return reports.approx_distinct_authors_by_team_month(_prs(spark, folder), bridge(spark, folder))


def team_lead_time_ranking(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Teams ranked by 28-day median whole-hour lead time on one day, fastest first."""
    return reports.team_lead_time_ranking(_prs(spark, folder), bridge(spark, folder), day)


def slowest_pull_requests_by_team(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k slowest human pull requests of each team (one row per id, its largest lead)."""
    return reports.slowest_pull_requests_by_team(_prs(spark, folder), bridge(spark, folder), k)


def release_frequency_by_team_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Releases per team and UTC week, zeros for empty weeks inside each team's span."""
    return reports.release_frequency_by_team_weekly(_prs(spark, folder), bridge(spark, folder))


def monthly_team_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month: human merges, releases, median whole-hour lead time, active authors."""
    return reports.monthly_team_summary(_prs(spark, folder), bridge(spark, folder))


def repository_ownership_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of rows in repositories of allow-listed teams."""
    return reports.repository_ownership_coverage(_prs(spark, folder), bridge(spark, folder))


def unowned_repository_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories with merges that no allow-listed team owns, and whether another team lists them."""
    return reports.unowned_repository_activity(_prs(spark, folder), bridge(spark, folder), tables.teams(spark, folder))


def shared_repository_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories listed by two or more teams, with those teams and their merged rows."""
    return reports.shared_repository_report(_prs(spark, folder), tables.teams(spark, folder))


def allowlist_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct allow-listed name: times listed, exact match, and loosely matching team names."""
    prepare(spark)
    return reports.allowlist_mismatches(tables.teams_to_show(spark, folder), tables.teams(spark, folder))


def duplicate_pull_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once: copies, distinct versions and the columns that differ."""
    return reports.duplicate_pull_request_report(_prs(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and empty counts of every stored column and nested field, in one pass."""
    return reports.column_null_profile(_prs(spark, folder))


def rolling_stats(spark: SparkSession, folder: str, lookbacks=(7, 28, 90), percentiles=(0.1, 0.5, 0.9),
                  end_day=None) -> DataFrame:
    """Generic trailing-window statistics of human lead hours, one column per lookback and percentile."""
    from pyspark.sql import functions as F

    from cadence.functions.columns import is_human, lead_hours, utc_day
    from cadence.operators.rolling import rolling_stats as rolling

    rows = _prs(spark, folder).where(is_human()).select(utc_day("mergedAt").alias("day"), lead_hours().alias("hours"))
    stats = rolling(rows, "day", "hours", lookbacks=lookbacks, percentiles=percentiles, end_day=end_day,
                    require_rows_in=min(lookbacks))
    cols = ["date"]
    for n in sorted(lookbacks):
        cols.append(F.col(f"count_{n}").alias(f"rows_{n}d"))
        for i, p in enumerate(percentiles):
            cols.append(F.col(f"pct_{n}")[i].alias(f"p{round(p * 100):02d}_{n}d"))
    return stats.select(*cols).orderBy(F.desc("date"))


def merge_activity_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows per UTC weekday (1 = Monday) and hour, human and bot, to see when work lands."""
    return reports.merge_activity_by_weekday_hour(_prs(spark, folder))


def unreviewed_merges_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly human merges and the share merged with no review, a review-coverage signal."""
    return reports.unreviewed_merges_monthly(_prs(spark, folder))


def contributor_concentration_by_team_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and UTC quarter: human merges, authors, and the busiest author's share."""
    return reports.contributor_concentration_by_team_quarter(_prs(spark, folder), bridge(spark, folder))
