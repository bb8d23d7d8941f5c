"""Entry points exposing the building blocks of the marts one by one.

Each reads the stored tables of ``folder`` and shows one step: scans,
filters, derived columns, the team joins, date bounds and calendars, the
trailing-window expansion, window statistics, sorting, list caps, unions,
snapshot and schema maintenance, and the scalar functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import columns as C
from cadence.jobs.marts import bridge
from cadence.operators import rolling as R
from cadence.operators import teams as T
from cadence.plans import marts
from cadence.schemas import PULL_REQUEST_COLUMNS, TEAM_SCHEMA, conform
from cadence.session import new_work_dir, prepare
from cadence.sources import ndjson, tables


def _prs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.pull_requests(spark, folder)


def _human_days(spark: SparkSession, folder: str) -> DataFrame:
    return _prs(spark, folder).where(C.is_human()).select(
        "id", C.utc_day("mergedAt").alias("day"), C.lead_seconds().alias("lead_seconds")
    )


def scan_nested_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pull requests with their nested author, repository, reviews and labels."""
    return _prs(spark, folder)


def teams_to_show(spark: SparkSession, folder: str) -> DataFrame:
    """The allow-list of team names, one row per listed name."""
    prepare(spark)
    return tables.teams_to_show(spark, folder)


def join_team_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Stored teams whose name is allow-listed (exact match, each team once)."""
    prepare(spark)
    return T.teams_in_scope(tables.teams(spark, folder), tables.teams_to_show(spark, folder))


def normalize_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team nodes of every usable team page reduced to name and repository list."""
    from cadence.plans.ingest import read_team_pages

    prepare(spark)
    return read_team_pages(tables.team_pages(spark, folder)).select("name", "repositories")


def exclude_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose author type is known and not 'Bot'."""
    return _prs(spark, folder).where(C.is_human())


def filter_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows meeting the exact release rule (bots included)."""
    return _prs(spark, folder).where(C.is_release())


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row with lead seconds, whole lead hours and merge day beside its columns."""
    return _prs(spark, folder).select(
        C.lead_seconds().alias("process_time"), C.lead_hours().alias("process_time_hour"),
        C.utc_day("mergedAt").alias("merged_day"), *PULL_REQUEST_COLUMNS,
    )


def join_prs_to_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row once per allow-listed team owning its repository."""
    prs = _prs(spark, folder)
    return T.attach_teams(prs, bridge(spark, folder)).select("teamName", *PULL_REQUEST_COLUMNS)


def date_bounds_observed(spark: SparkSession, folder: str) -> DataFrame:
    """First and last UTC merge day of human-authored rows."""
    return R.date_bounds(_human_days(spark, folder), "day")


def date_bounds_to_today(spark: SparkSession, folder: str) -> DataFrame:
    """First UTC merge day of releases, and today."""
    prs = _prs(spark, folder).where(C.is_release()).select(C.utc_day("mergedAt").alias("day"))
    return R.date_bounds(prs, "day", F.current_date())


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every date from the first to the last UTC merge day of human-authored rows."""
    return R.date_spine(R.date_bounds(_human_days(spark, folder), "day"))


def attach_scalar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Human-authored rows with the series' first and last day attached (a one-row broadcast)."""
    rows = _human_days(spark, folder)
    return rows.crossJoin(F.broadcast(R.date_bounds(rows, "day")))


def join_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each human-authored row with every date whose 28-day window holds it."""
    return R.trailing_days(_human_days(spark, folder), "day", marts.LOOKBACK_DAYS).select(
        "date", "id", "day", "lead_seconds")


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 28-day trailing count of human-authored rows."""
    stats = R.rolling_stats(_human_days(spark, folder), "day", "lead_seconds", percentiles=[])
    return stats.select("date", F.col("count_28").alias("pr_count"))


def window_median(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 28-day trailing exact median of human lead seconds."""
    stats = R.rolling_stats(_human_days(spark, folder), "day", "lead_seconds", percentiles=[0.5], bucket=marts.HOUR)
    return stats.select("date", F.col("pct_28")[0].alias("median_lead_seconds"))


def window_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily 28-day trailing exact quartiles of human lead seconds."""
    stats = R.rolling_stats(_human_days(spark, folder), "day", "lead_seconds", percentiles=marts.QUARTILES, bucket=marts.HOUR)
    return stats.select("date", *[F.col("pct_28")[i].alias(n) for i, n in enumerate(("p25", "median", "p75"))])


def collapse_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows, human rows and the largest lead time per UTC merge day."""
    prs = _prs(spark, folder)
    return prs.groupBy(C.utc_day("mergedAt").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(C.is_human()).alias("human_rows"),
        F.max(C.lead_seconds()).alias("max_lead_seconds"))


def join_long_short_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and day, the 28-day and 7-day counts side by side (7-day window non-empty)."""
    return marts.process_time_history_by_team_name(_prs(spark, folder), bridge(spark, folder)).select(
        "date", "teamName", "pr_count", "pr_count_7d")


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The daily release series, newest date first."""
    return marts.deploy_count(_prs(spark, folder)).orderBy(F.desc("date"))


def cap_nested_lists(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Each stored row's first n labels (the fetch's list cap)."""
    return _prs(spark, folder).select("id", F.slice("labelNames", 1, n).alias("labelNames"))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows followed by the normalised rows of usable pages, duplicates kept."""
    from cadence.plans.ingest import normalize_pull_requests

    stored = _prs(spark, folder)
    fetched = normalize_pull_requests(tables.pr_pages(spark, folder)).select(*PULL_REQUEST_COLUMNS)
    return stored.unionByName(fetched)


def scalar_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Every scalar function of the marts applied to each stored row."""
    prs = _prs(spark, folder)
    return prs.select(
        "id",
        C.lead_seconds().alias("lead_seconds"),
        C.lead_hours().alias("lead_hours"),
        C.utc_day("mergedAt").alias("merge_day"),
        F.current_date().alias("today"),
        F.date_sub(C.utc_day("mergedAt"), 28).alias("window_start"),
        F.size(F.sequence(F.date_sub(C.utc_day("mergedAt"), 28), C.utc_day("mergedAt"))).alias("window_dates"),
        C.title_match().alias("release_title"),
        C.label_match().alias("release_label"),
        F.concat(F.coalesce("repository.nameWithOwner", F.lit("")), C.utc_day("mergedAt").cast("string"))
        .alias("repo_day_key"),
        F.get(F.col("labelNames"), 0).alias("first_label"),
        (C.lead_seconds() / F.lit(3600.0)).alias("lead_hours_exact"),
        F.coalesce(C.is_release(), F.lit(False)).alias("is_release"),
        F.to_json(F.struct("id", "title", "author")).alias("record_json"),
        F.date_format(F.col("mergedAt"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("merged_iso"),
    )


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the tables and the team bridge as views, then query them with Spark SQL."""
    prepare(spark)
    tables.pull_requests(spark, folder).createOrReplaceTempView("pull_requests")
    bridge(spark, folder).createOrReplaceTempView("teams_repositories_relation")
    return spark.sql(
        "SELECT b.teamName, count(*) AS pr_rows FROM pull_requests p "
        "JOIN teams_repositories_relation b ON p.repository.nameWithOwner = b.repositoryNameWithOwner "
        "GROUP BY b.teamName"
    )


def write_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored rows as NDJSON and read the files back as text lines."""
    prepare(spark)
    out = new_work_dir(spark, "ndjson")
    ndjson.export_ndjson(tables.pull_requests(spark, folder), out)
    return spark.read.text(out)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append page rows carrying fields the API added; older rows read them as NULL."""
    from cadence.jobs.ingest import append_with_schema_evolution

    return append_with_schema_evolution(spark, folder)


def replace_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the team table whole with the latest complete listing."""
    prepare(spark)
    from cadence.jobs.ingest import refresh_teams

    path = new_work_dir(spark, "teams-snapshot")
    conform(tables.teams(spark, folder), TEAM_SCHEMA).write.parquet(path)
    return refresh_teams(spark, tables.team_pages(spark, folder), path)




# DuckDB statements of the same results, over tables registered under their names.
_H = "author.typename IS NOT NULL AND author.typename <> 'Bot'"
_DAY = "CAST(timezone('UTC', mergedAt) AS DATE)"
_SECS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 1000000.0) AS BIGINT)"
_HRS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 3600000000.0) AS BIGINT)"
_REL = ("(baseRefName IN ('main', 'master') AND (starts_with(title, 'Release ') OR starts_with(title, '【リリース】') "
        "OR coalesce(list_contains(labelNames, 'Release') OR list_contains(labelNames, 'release'), false)))")
_COLS = ", ".join(PULL_REQUEST_COLUMNS)
_HUMAN_DAYS = f"SELECT id, {_DAY} AS day, {_SECS} AS lead_seconds FROM pull_requests WHERE {_H}"
_BRIDGE = ("SELECT name AS teamName, unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) "
           "AS repositoryNameWithOwner FROM teams WHERE name IN (SELECT teamName FROM teams_to_show)")

SCAN_NESTED_TABLE_SQL = "SELECT * FROM pull_requests"
TEAMS_TO_SHOW_SQL = "SELECT teamName FROM teams_to_show"
JOIN_TEAM_ALLOWLIST_SQL = "SELECT * FROM teams WHERE name IN (SELECT teamName FROM teams_to_show)"
EXCLUDE_BOTS_SQL = f"SELECT * FROM pull_requests WHERE {_H}"
FILTER_RELEASES_SQL = f"SELECT * FROM pull_requests WHERE {_REL}"
DERIVE_COLUMNS_SQL = f"SELECT {_SECS} AS process_time, {_HRS} AS process_time_hour, {_DAY} AS merged_day, * FROM pull_requests"
JOIN_PRS_TO_TEAMS_SQL = (f"SELECT b.teamName, p.* FROM pull_requests p JOIN ({_BRIDGE}) b "
                         "ON p.repository.nameWithOwner = b.repositoryNameWithOwner")
DATE_BOUNDS_OBSERVED_SQL = f"SELECT min(day) AS start_day, max(day) AS end_day FROM ({_HUMAN_DAYS})"
DATE_BOUNDS_TO_TODAY_SQL = f"SELECT min({_DAY}) AS start_day, current_date AS end_day FROM pull_requests WHERE {_REL}"
DATE_SPINE_SQL = (f"SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date "
                  f"FROM ({_HUMAN_DAYS})")
ATTACH_SCALAR_BOUNDS_SQL = (f"SELECT h.*, b.start_day, b.end_day FROM ({_HUMAN_DAYS}) h, "
                            f"(SELECT min(day) AS start_day, max(day) AS end_day FROM ({_HUMAN_DAYS})) b")
JOIN_TRAILING_DAYS_SQL = f"""
WITH h AS ({_HUMAN_DAYS}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM h)
SELECT c.date, h.id, h.day, h.lead_seconds FROM cal c JOIN h ON h.day BETWEEN c.date - 28 AND c.date"""
_WINDOW = f"""
WITH h AS ({_HUMAN_DAYS}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM h)
SELECT c.date, {{cols}} FROM cal c JOIN h ON h.day BETWEEN c.date - 28 AND c.date GROUP BY c.date"""
WINDOW_COUNT_SQL = _WINDOW.format(cols="count(*) AS pr_count")
WINDOW_MEDIAN_SQL = _WINDOW.format(cols="quantile_cont(lead_seconds, 0.5) AS median_lead_seconds")
WINDOW_QUARTILES_SQL = _WINDOW.format(cols="quantile_cont(lead_seconds, 0.25) AS p25, "
                                           "quantile_cont(lead_seconds, 0.5) AS median, "
                                           "quantile_cont(lead_seconds, 0.75) AS p75")
COLLAPSE_BY_DAY_SQL = (f"SELECT {_DAY} AS date, count(*) AS \"rows\", count(*) FILTER (WHERE {_H}) AS human_rows, "
                       f"max({_SECS}) AS max_lead_seconds FROM pull_requests GROUP BY 1")
CAP_NESTED_LISTS_SQL = "SELECT id, labelNames[1:100] AS labelNames FROM pull_requests"
REGISTER_VIEWS_SQL = (f"SELECT b.teamName, count(*) AS pr_rows FROM pull_requests p JOIN ({_BRIDGE}) b "
                      "ON p.repository.nameWithOwner = b.repositoryNameWithOwner GROUP BY b.teamName")
JOIN_LONG_SHORT_WINDOWS_SQL = (
    "SELECT date, teamName, pr_count, pr_count_7d FROM ("
    + marts.PROCESS_TIME_HISTORY_BY_TEAM_NAME_SQL.replace("ORDER BY date DESC, teamName", "") + ")"
)
