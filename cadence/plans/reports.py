"""Lead-time and release reports over the stored pull requests.

Each report is one declarative plan: filters and projections reach the
Parquet scan, grouped statistics use partial (map-side) aggregation, and
top-k per group uses a window limit that Spark applies before the shuffle.
Exact percentiles interpolate at rank p * (n - 1) over non-NULL values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import (
    is_human,
    is_release,
    label_match,
    lead_hours,
    lead_seconds,
    month_start,
    release_match,
    title_match,
    utc_day,
    week_start,
)
from cadence.functions.text import loose_release, loose_release_candidate
from cadence.operators.quantiles import gaps_between, grouped_percentiles, join_null_safe
from cadence.operators.rolling import rolling_stats
from cadence.operators.sizing import broadcast_if_small
from cadence.operators.teams import attach_teams, flatten_team_repositories
from cadence.plans.marts import LOOKBACK_DAYS, QUARTILES, SHORT_LOOKBACK_DAYS
from cadence.schemas import PULL_REQUEST_COLUMNS

HOUR = 3600.0


def _repo() -> Column:
    return F.col("repository.nameWithOwner")


# ---------------------------------------------------------------- per row


def lead_time_per_pull_request(prs: DataFrame) -> DataFrame:
    """Per stored row: UTC merge day and lead time in seconds, whole and fractional hours."""
    secs = lead_seconds()
    return prs.select(
        "id",
        utc_day("mergedAt").alias("merge_day"),
        secs.alias("lead_seconds"),
        lead_hours().alias("lead_hours"),
        (secs / HOUR).alias("lead_hours_exact"),
    )


def release_log(prs: DataFrame) -> DataFrame:
    """Every release row with what matched it (title, label or both)."""
    return prs.where(is_release()).select(
        "id",
        _repo().alias("repositoryNameWithOwner"),
        "mergedAt",
        utc_day("mergedAt").alias("merge_day"),
        "title",
        release_match().alias("matched_by"),
        lead_seconds().alias("lead_seconds"),
    )


def lead_time_anomalies(prs: DataFrame) -> DataFrame:
    """Rows whose lead time is unmeasurable (no first commit) or negative."""
    issue = (
        F.when(F.col("firstCommittedAt").isNull(), F.lit("missing_first_commit"))
        .when(F.col("firstCommittedAt") > F.col("mergedAt"), F.lit("negative"))
    )
    return prs.select(
        "id",
        _repo().alias("repositoryNameWithOwner"),
        "mergedAt",
        "firstCommittedAt",
        lead_seconds().alias("lead_seconds"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def release_near_misses(prs: DataFrame) -> DataFrame:
    """Rows that look like releases under loose matching but fail the exact rule."""
    candidates = prs.where(~F.coalesce(is_release(), F.lit(False)) & loose_release_candidate())
    return candidates.where(loose_release()).select(
        "id", "mergedAt", "title", "baseRefName", "labelNames"
    )


def cap_label_lists(prs: DataFrame, n: int = 100) -> DataFrame:
    """First n labels of each row and how many were dropped."""
    labels = F.col("labelNames")
    dropped = F.when(labels.isNull(), F.lit(None)).otherwise(F.greatest(F.size(labels) - F.lit(n), F.lit(0)))
    return prs.select("id", F.slice(labels, 1, n).alias("labelNames"), dropped.cast("int").alias("dropped_labels"))


def cap_team_repositories(teams: DataFrame, n: int = 100) -> DataFrame:
    """First n repository names of each team and how many were dropped."""
    names = F.coalesce(F.transform("repositories.nodes", lambda x: x["nameWithOwner"]), F.array().cast("array<string>"))
    return teams.select(
        "name",
        F.slice(names, 1, n).alias("repositories"),
        F.greatest(F.size(names) - F.lit(n), F.lit(0)).cast("int").alias("dropped_repositories"),
    )


# ---------------------------------------------------------------- grouped


def daily_merge_counts(prs: DataFrame) -> DataFrame:
    """Rows, human rows and releases per UTC merge day."""
    return prs.groupBy(utc_day("mergedAt").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_human()).alias("non_bot_rows"),
        F.count_if(is_release()).alias("releases"),
    )


def coding_and_review_time(prs: DataFrame) -> DataFrame:
    """Monthly medians of coding time (first commit to opening) and review time (opening to merge)."""
    base = prs.where(is_human()).select(
        month_start("mergedAt").alias("month"),
        lead_seconds("firstCommittedAt", "createdAt").alias("coding"),
        lead_seconds("createdAt", "mergedAt").alias("review"),
    )
    counts = base.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    coding = grouped_percentiles(base, ["month"], "coding", [0.5], "_c")
    review = grouped_percentiles(base, ["month"], "review", [0.5], "_r")
    out = join_null_safe(join_null_safe(counts, coding, ["month"], "left"), review, ["month"], "left")
    return out.select("month", "rows", (F.col("_c")[0] / HOUR).alias("coding_median_hours"),
                      (F.col("_r")[0] / HOUR).alias("review_median_hours"))


SIZE_CLASSES = ((10, "XS"), (100, "S"), (1000, "M"), (10000, "L"))


def size_class(size: Column) -> Column:
    """XS below 10 changed lines, S to 99, M to 999, L to 9999, XL beyond."""
    expr = F.when(size.isNull(), F.lit(None).cast("string"))
    for bound, name in SIZE_CLASSES:
        expr = expr.when(size < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit("XL"))


def lead_time_by_pr_size(prs: DataFrame) -> DataFrame:
    """Median and upper-quartile lead time by change-size class."""
    base = prs.where(is_human()).select(
        size_class(F.col("additions") + F.col("deletions")).alias("size_class"), lead_seconds().alias("lead")
    )
    counts = base.groupBy("size_class").agg(F.count(F.lit(1)).alias("rows"))
    pcts = grouped_percentiles(base, ["size_class"], "lead", [0.5, 0.75], "_p")
    return join_null_safe(counts, pcts, ["size_class"], "left").select(
        "size_class", "rows", (F.col("_p")[0] / HOUR).alias("median_lead_hours"),
        (F.col("_p")[1] / HOUR).alias("p75_lead_hours"))


def review_count_vs_lead_time(prs: DataFrame) -> DataFrame:
    """Median lead time by number of reviews received."""
    base = prs.where(is_human()).select(F.col("reviews.totalCount").alias("review_count"), lead_seconds().alias("lead"))
    counts = base.groupBy("review_count").agg(F.count(F.lit(1)).alias("rows"))
    pcts = grouped_percentiles(base, ["review_count"], "lead", [0.5], "_p")
    return join_null_safe(counts, pcts, ["review_count"], "left").select(
        "review_count", "rows", (F.col("_p")[0] / HOUR).alias("median_lead_hours"))


def lead_time_by_author(prs: DataFrame) -> DataFrame:
    """Per human author: rows, distinct repositories, median and p90 whole-hour lead time."""
    base = prs.where(is_human()).select(
        F.col("author.login").alias("login"), _repo().alias("repo"), lead_hours().alias("hours")
    )
    counts = base.groupBy("login").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("repo").alias("repositories"))
    pcts = grouped_percentiles(base, ["login"], "hours", [0.5, 0.9], "_p")
    return join_null_safe(counts, pcts, ["login"], "left").select(
        "login", "rows", "repositories", F.col("_p")[0].alias("median_lead_hours"),
        F.col("_p")[1].alias("p90_lead_hours"))


def time_between_releases(prs: DataFrame) -> DataFrame:
    """Per repository: releases, median and longest gap between consecutive release instants.

    Gaps come from a lag over range partitions (``gaps_between``), so a
    repository with most of the releases is still spread over many tasks.
    """
    instants = prs.where(is_release()).select(_repo().alias("repositoryNameWithOwner"), "mergedAt").distinct()
    gaps = gaps_between(instants, ["repositoryNameWithOwner"], "mergedAt").withColumn(
        "_gap", lead_seconds(F.col("_prev"), F.col("mergedAt"))
    )
    stats = gaps.groupBy("repositoryNameWithOwner").agg(
        F.count(F.lit(1)).alias("releases"),
        (F.max("_gap") / HOUR).alias("max_gap_hours"),
        F.max("mergedAt").alias("last_release"),
    ).where(F.col("releases") >= 2)
    median = grouped_percentiles(gaps, ["repositoryNameWithOwner"], "_gap", [0.5], "_p")
    return join_null_safe(stats, median, ["repositoryNameWithOwner"], "left").select(
        "repositoryNameWithOwner", "releases", (F.col("_p")[0] / HOUR).alias("median_gap_hours"),
        "max_gap_hours", "last_release")


def first_time_contributors(prs: DataFrame) -> DataFrame:
    """Each human author's first merge: when, where, and its month."""
    first = F.min(F.struct(F.col("mergedAt"), _repo().alias("repo")))
    return (
        prs.where(is_human() & F.col("author.login").isNotNull() & F.col("mergedAt").isNotNull())
        .groupBy(F.col("author.login").alias("login"))
        .agg(first.alias("_f"))
        .select("login", F.col("_f.mergedAt").alias("first_merged_at"), F.col("_f.repo").alias("first_repository"),
                month_start(F.col("_f.mergedAt")).alias("first_month"))
    )


def _top_k(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    # row_number() with a bound is planned as a window group limit, which
    # keeps only k rows per group in each task before the shuffle.
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def repository_leaderboard_monthly(prs: DataFrame, k: int = 10) -> DataFrame:
    """The k repositories with most merged rows in each month."""
    counts = prs.groupBy(month_start("mergedAt").alias("month"), _repo().alias("repositoryNameWithOwner")).agg(
        F.count(F.lit(1)).alias("pr_rows")
    )
    top = _top_k(counts, ["month"], [F.desc("pr_rows"), F.asc("repositoryNameWithOwner")], k)
    return top.select("month", "rank", "repositoryNameWithOwner", "pr_rows")


def bot_share_by_month(prs: DataFrame) -> DataFrame:
    """Monthly rows, bot rows, rows without author, and the bot share."""
    typename = F.col("author.typename")
    return (
        prs.groupBy(month_start("mergedAt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(typename == F.lit("Bot"), F.lit(False))).alias("bot_rows"),
            F.count_if(F.col("author").isNull() | typename.isNull()).alias("no_author_rows"),
        )
        .withColumn("bot_share", F.col("bot_rows") / F.col("rows"))
    )


def base_branch_breakdown(prs: DataFrame) -> DataFrame:
    """Rows and release-titled rows per repository and exact target branch."""
    return prs.groupBy(_repo().alias("repositoryNameWithOwner"), "baseRefName").agg(
        F.count(F.lit(1)).alias("pr_rows"),
        F.count_if(title_match() | label_match()).alias("release_titled_rows"),
    )


def label_usage_monthly(prs: DataFrame) -> DataFrame:
    """Rows carrying each exact label text per month (all labels, uncapped)."""
    return (
        prs.select(month_start("mergedAt").alias("month"), F.explode(F.array_distinct("labelNames")).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("month", "label")
        .agg(F.count(F.lit(1)).alias("pr_rows"))
    )


def org_delivery_summary_monthly(prs: DataFrame) -> DataFrame:
    """Monthly human merges, their median lead time, releases and release days."""
    base = prs.select(
        month_start("mergedAt").alias("month"), is_human().alias("_h"), is_release().alias("_r"),
        utc_day("mergedAt").alias("_day"), lead_seconds().alias("_lead"),
    )
    counts = base.groupBy("month").agg(
        F.count_if("_h").alias("merged_prs"),
        F.count_if("_r").alias("releases"),
        F.count_distinct(F.when(F.col("_r"), F.col("_day"))).alias("release_days"),
    )
    median = grouped_percentiles(base.where("_h"), ["month"], "_lead", [0.5], "_p")
    return join_null_safe(counts, median, ["month"], "left").select(
        "month", "merged_prs", (F.col("_p")[0] / HOUR).alias("median_lead_hours"), "releases", "release_days")


def release_frequency_weekly(prs: DataFrame) -> DataFrame:
    """Releases per UTC week (Monday start), empty weeks included as zeros."""
    rel = prs.where(is_release()).select(
        week_start("mergedAt").alias("week_start"), utc_day("mergedAt").alias("day"), _repo().alias("repo")
    )
    counts = rel.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_distinct("day").alias("release_days"),
        F.count_distinct("repo").alias("repositories"),
    )
    weeks = counts.agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b")).select(
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    return weeks.join(counts, "week_start", "left").select(
        "week_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("releases", "release_days", "repositories")],
    )


# ---------------------------------------------------------------- rolling


def rolling_pr_size_percentiles(prs: DataFrame) -> DataFrame:
    """Daily 28-day trailing count and quartiles of change size for human authors."""
    rows = prs.where(is_human()).select(
        utc_day("mergedAt").alias("day"), (F.col("additions") + F.col("deletions")).alias("size")
    )
    n = LOOKBACK_DAYS
    stats = rolling_stats(rows, "day", "size", lookbacks=[n], percentiles=QUARTILES)
    return stats.select(
        "date",
        F.col(f"count_{n}").alias("pr_count"),
        F.col(f"pct_{n}")[0].alias("size_p25"),
        F.col(f"pct_{n}")[1].alias("size_median"),
        F.col(f"pct_{n}")[2].alias("size_p75"),
    ).orderBy(F.desc("date"))


def rolling_lead_time_by_repository(prs: DataFrame) -> DataFrame:
    """Per repository, daily 28-day trailing count and median whole-hour lead time."""
    rows = prs.where(is_human()).select(
        _repo().alias("repositoryNameWithOwner"), utc_day("mergedAt").alias("day"), lead_hours().alias("hours")
    )
    n = LOOKBACK_DAYS
    stats = rolling_stats(rows, "day", "hours", keys=["repositoryNameWithOwner"], lookbacks=[n], percentiles=[0.5])
    return stats.select(
        "date", "repositoryNameWithOwner", F.col(f"count_{n}").alias("pr_count"),
        F.col(f"pct_{n}")[0].alias("median_lead_hours"),
    )


def process_time_history_quartiles(prs: DataFrame, approximate: bool = False) -> DataFrame:
    """Organisation-wide daily 28-day and 7-day counts and quartiles of whole-hour lead time."""
    rows = prs.where(is_human()).select(utc_day("mergedAt").alias("day"), lead_hours().alias("hours"))
    long_, short = LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
    stats = rolling_stats(rows, "day", "hours", lookbacks=[short, long_], percentiles=QUARTILES,
                          require_rows_in=short, approximate=approximate)
    return stats.select(
        "date",
        F.col(f"count_{long_}").alias("pr_count"),
        F.col(f"pct_{long_}")[0].alias("p25"),
        F.col(f"pct_{long_}")[1].alias("median"),
        F.col(f"pct_{long_}")[2].alias("p75"),
        F.col(f"count_{short}").alias("pr_count_7d"),
        F.col(f"pct_{short}")[0].alias("p25_7d"),
        F.col(f"pct_{short}")[1].alias("median_7d"),
        F.col(f"pct_{short}")[2].alias("p75_7d"),
    ).orderBy(F.desc("date"))


def approx_process_time_history(prs: DataFrame) -> DataFrame:
    """Daily 28-day count (exact) and median lead time (bounded rank error)."""
    rows = prs.where(is_human()).select(utc_day("mergedAt").alias("day"), lead_seconds().alias("lead"))
    n = LOOKBACK_DAYS
    stats = rolling_stats(rows, "day", "lead", lookbacks=[n], percentiles=[0.5], approximate=True)
    return stats.select(
        "date", F.col(f"count_{n}").alias("pr_count"),
        (F.col(f"pct_{n}")[0] / HOUR).alias("process_time_hour_median"),
    ).orderBy(F.desc("date"))


def approx_process_time_history_by_team_name(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per team, daily 28-day and 7-day exact counts and sketched quartiles of whole-hour lead time."""
    paired = attach_teams(prs.where(is_human()), bridge).select(
        "teamName", utc_day("mergedAt").alias("day"), lead_hours().alias("hours")
    )
    long_, short = LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
    stats = rolling_stats(paired, "day", "hours", keys=["teamName"], lookbacks=[short, long_],
                          percentiles=QUARTILES, require_rows_in=short, approximate=True)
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


def approx_lead_time_quantiles_by_repository(prs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per repository: exact rows and sketched p50, p90, p99 lead time in hours."""
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    return (
        prs.where(is_human())
        .groupBy(_repo().alias("repositoryNameWithOwner"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.percentile_approx(lead_seconds().cast("double"), probs, accuracy).alias("_p"))
        .select("repositoryNameWithOwner", "rows", *[
            (F.col("_p")[i] / HOUR).alias(name) for i, name in enumerate(("p50_hours", "p90_hours", "p99_hours"))
        ])
    )


# ---------------------------------------------------------------- per team


def team_lead_time_ranking(prs: DataFrame, bridge: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Teams ranked by 28-day median whole-hour lead time on one day, fastest first.

    Only the rows inside that day's window are read. Without a day, the last
    merge day over all teams is used, the day the team series ends.
    """
    paired = attach_teams(prs.where(is_human()), bridge).select(
        "teamName", utc_day("mergedAt").alias("day"), lead_hours().alias("hours")
    )
    long_, short = LOOKBACK_DAYS, SHORT_LOOKBACK_DAYS
    day = day or paired.agg(F.max("day")).first()[0]
    target = F.lit(None if day is None else str(day)).cast("date")
    paired = paired.where(F.col("day").between(F.date_sub(target, long_), target))
    stats = rolling_stats(paired, "day", "hours", keys=["teamName"], lookbacks=[short, long_],
                          percentiles=[0.5], require_rows_in=short, end_day=target, start_day=target)
    ranked = stats.select(
        "teamName", F.col(f"count_{long_}").alias("pr_count"), F.col(f"pct_{long_}")[0].alias("median_lead_hours")
    ).where(F.col("median_lead_hours").isNotNull())
    # One row per team on one day: the global window is over a handful of rows.
    w = Window.orderBy("median_lead_hours")
    return ranked.withColumn("rank", F.rank().over(w).cast("int")).orderBy("rank", "teamName")


def slowest_pull_requests_by_team(prs: DataFrame, bridge: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest human pull requests of each team (one row per id, its largest lead)."""
    paired = attach_teams(prs.where(is_human()), bridge).select("teamName", "id", lead_seconds().alias("lead_seconds"))
    per_id = paired.where(F.col("lead_seconds").isNotNull()).groupBy("teamName", "id").agg(
        F.max("lead_seconds").alias("lead_seconds")
    )
    top = _top_k(per_id, ["teamName"], [F.desc("lead_seconds"), F.asc("id")], k)
    return top.select("teamName", F.col("rank").cast("int").alias("rank"), "id", "lead_seconds")


def release_frequency_by_team_weekly(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Releases per team and UTC week, zeros for empty weeks inside each team's span."""
    rel = attach_teams(prs.where(is_release()), bridge).select(
        "teamName", week_start("mergedAt").alias("week_start"), utc_day("mergedAt").alias("day")
    )
    counts = rel.groupBy("teamName", "week_start").agg(
        F.count(F.lit(1)).alias("releases"), F.count_distinct("day").alias("release_days")
    )
    spans = counts.groupBy("teamName").agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b"))
    weeks = spans.select("teamName", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return weeks.join(counts, ["teamName", "week_start"], "left").select(
        "teamName", "week_start",
        F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases"),
        F.coalesce("release_days", F.lit(0)).cast("bigint").alias("release_days"),
    )


def monthly_team_summary(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per team and month: human merges, releases, median whole-hour lead time, active authors."""
    paired = attach_teams(prs, bridge).select(
        "teamName", month_start("mergedAt").alias("month"), is_human().alias("_h"), is_release().alias("_r"),
        lead_hours().alias("_hours"), F.col("author.login").alias("_login"),
    )
    counts = paired.groupBy("teamName", "month").agg(
        F.count_if("_h").alias("merged_prs"),
        F.count_if("_r").alias("releases"),
        F.count_distinct(F.when(F.col("_h"), F.col("_login"))).alias("authors"),
    )
    median = grouped_percentiles(paired.where("_h"), ["teamName", "month"], "_hours", [0.5], "_p")
    return join_null_safe(counts, median, ["teamName", "month"], "left").select(
        "teamName", "month", "merged_prs", "releases", F.col("_p")[0].alias("median_lead_hours"), "authors")


def repository_ownership_coverage(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Monthly share of rows in repositories of allow-listed teams.

    Rows are first counted per month and repository, so the join with the
    ownership side runs over that small summary, not over the rows.
    """
    per_repo = prs.groupBy(month_start("mergedAt").alias("month"), _repo().alias("_repo")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    owners = bridge.groupBy(F.col("repositoryNameWithOwner").alias("_repo")).agg(F.count(F.lit(1)).alias("_teams"))
    joined = per_repo.join(broadcast_if_small(owners), "_repo", "left")
    return (
        joined.groupBy("month")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum(F.when(F.col("_teams").isNotNull(), F.col("_rows")).otherwise(F.lit(0))).alias("owned_rows"),
            F.sum(F.coalesce(F.col("_teams"), F.lit(0)) * F.col("_rows")).alias("team_rows"),
        )
        .select("month", F.col("rows").cast("bigint"), F.col("owned_rows").cast("bigint"),
                F.col("team_rows").cast("bigint"), (F.col("owned_rows") / F.col("rows")).alias("owned_share"))
    )


def approx_distinct_authors_by_team_month(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct human authors per team and month.

    Rows are first counted per author, so a team with a large share of all
    rows is summed before the shuffle and the count is exact at every size.
    """
    paired = attach_teams(prs.where(is_human() & F.col("author.login").isNotNull()), bridge).select(
        "teamName", month_start("mergedAt").alias("month"), F.col("author.login").alias("login")
    )
    per_author = paired.groupBy("teamName", "month", "login").agg(F.count(F.lit(1)).alias("_rows"))
    return per_author.groupBy("teamName", "month").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("_rows").alias("rows"))


# ---------------------------------------------------------------- ownership


def unowned_repository_activity(prs: DataFrame, bridge: DataFrame, teams: DataFrame) -> DataFrame:
    """Repositories with merges that no allow-listed team owns, and whether another team lists them."""
    per_repo = prs.groupBy(_repo().alias("repositoryNameWithOwner")).agg(
        F.count(F.lit(1)).alias("pr_rows"), F.min("mergedAt").alias("first_merged"), F.max("mergedAt").alias("last_merged")
    )
    owned = bridge.select(F.col("repositoryNameWithOwner").alias("_repo")).distinct()
    listed = flatten_team_repositories(teams).select(F.col("repositoryNameWithOwner").alias("_listed")).distinct()
    unowned = per_repo.join(broadcast_if_small(owned), per_repo["repositoryNameWithOwner"] == F.col("_repo"), "left_anti")
    return unowned.join(
        broadcast_if_small(listed), unowned["repositoryNameWithOwner"] == F.col("_listed"), "left"
    ).select("repositoryNameWithOwner", "pr_rows", "first_merged", "last_merged",
             F.col("_listed").isNotNull().alias("owned_by_other_team"))


def shared_repository_report(prs: DataFrame, teams: DataFrame) -> DataFrame:
    """Repositories listed by two or more teams, with those teams and their merged rows."""
    pairs = flatten_team_repositories(teams).where(F.col("repositoryNameWithOwner").isNotNull()).distinct()
    shared = (
        pairs.groupBy("repositoryNameWithOwner")
        .agg(F.count(F.lit(1)).alias("team_count"), F.array_sort(F.collect_list("teamName")).alias("teams"))
        .where(F.col("team_count") >= 2)
    )
    counts = prs.groupBy(_repo().alias("repositoryNameWithOwner")).agg(F.count(F.lit(1)).alias("_rows"))
    return shared.join(counts, "repositoryNameWithOwner", "left").select(
        "repositoryNameWithOwner", "team_count", "teams", F.coalesce("_rows", F.lit(0)).alias("pr_rows")
    )


def allowlist_mismatches(allowlist: DataFrame, teams: DataFrame) -> DataFrame:
    """Each distinct allow-listed name: times listed, exact match, and loosely matching team names."""
    def loose(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    listed = allowlist.groupBy("teamName").agg(F.count(F.lit(1)).alias("listed"))
    names = teams.select(F.col("name").alias("_name")).distinct()
    exact = listed.join(names, listed["teamName"] == names["_name"], "left").select(
        "teamName", "listed", F.col("_name").isNotNull().alias("matches_exactly")
    )
    loose_names = names.select(loose(F.col("_name")).alias("_key"), "_name")
    matched = (
        exact.join(loose_names, loose(exact["teamName"]) == F.col("_key"), "left")
        .groupBy("teamName", "listed", "matches_exactly")
        .agg(F.array_sort(F.collect_list("_name")).alias("_loose"))
    )
    joined = F.when(F.size("_loose") > 0, F.array_join("_loose", ", "))
    return matched.select(
        "teamName", "listed", "matches_exactly",
        F.when(F.col("matches_exactly"), F.lit(None).cast("string")).otherwise(joined).alias("loose_match"),
    )


# ---------------------------------------------------------------- quality


def duplicate_pull_request_report(prs: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct versions and the columns that differ.

    Duplicate ids are found from the id column alone; only their rows then
    go through the wide comparison. Differences use bounded aggregates (min,
    max and non-NULL counts), never a collected list of copies.
    """
    dup_ids = prs.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    rows = prs.join(dup_ids.select("_id"), prs["id"] == F.col("_id"), "left_semi")
    versions = rows.groupBy(*PULL_REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in PULL_REQUEST_COLUMNS:
        if c == "id":
            continue
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(F.lit(0))).alias(f"_nul_{c}")]
    per_id = versions.groupBy("id").agg(*aggs)
    flags = []
    for c in sorted(x for x in PULL_REQUEST_COLUMNS if x != "id"):
        nulls = F.col(f"_nul_{c}")
        differs = (~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))) | ((nulls > 0) & (nulls < F.col("copies")))
        flags.append(F.when(differs, F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return per_id.select("id", F.col("copies").cast("bigint"), "versions", differing.alias("differing_columns"))


PROFILED_FIELDS = PULL_REQUEST_COLUMNS[:3] + ["author.login", "author.typename"] + PULL_REQUEST_COLUMNS[3:] + [
    "repository.nameWithOwner", "reviews.totalCount"]


def column_null_profile(prs: DataFrame) -> DataFrame:
    """NULL and empty counts of every stored column and nested field, in one pass."""
    types = {f.name: f.dataType.simpleString() for f in prs.schema.fields}
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, name in enumerate(PROFILED_FIELDS):
        c = F.col(name)
        top = name.split(".")[0]
        kind = "string" if "." in name and name != "reviews.totalCount" else types.get(top, "")
        if "." in name and name == "reviews.totalCount":
            kind = "bigint"
        if kind == "string":
            empty = F.count_if(c == F.lit(""))
        elif kind.startswith("array"):
            empty = F.count_if(F.size(c) == F.lit(0))
        else:
            empty = F.lit(0).cast("bigint")
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), empty.alias(f"_e{i}")]
        entries.append(F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("null_rows"),
                                F.col(f"_e{i}").cast("bigint").alias("empty_rows")))
    totals = prs.agg(*aggs)
    return totals.select("_rows", F.explode(F.array(*entries)).alias("_e")).select(
        "_e.column_name", F.col("_rows").alias("rows"), "_e.null_rows", "_e.empty_rows"
    )


# ---------------------------------------------------------------- DuckDB statements
# The same results in DuckDB SQL over tables registered under their names,
# used by the tests as an independent statement of each report.

_H = "author.typename IS NOT NULL AND author.typename <> 'Bot'"
_DAY = "CAST(timezone('UTC', mergedAt) AS DATE)"
_MONTH = f"CAST(date_trunc('month', {_DAY}) AS DATE)"
_WEEK = f"CAST(date_trunc('week', {_DAY}) AS DATE)"
_SECS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 1000000.0) AS BIGINT)"
_HRS = "CAST(trunc((epoch_us(mergedAt) - epoch_us(firstCommittedAt)) / 3600000000.0) AS BIGINT)"
_TITLE = "(starts_with(title, 'Release ') OR starts_with(title, '【リリース】'))"
_LABEL = "coalesce(list_contains(labelNames, 'Release') OR list_contains(labelNames, 'release'), false)"
_REL = f"(baseRefName IN ('main', 'master') AND ({_TITLE} OR {_LABEL}))"
_BRIDGE = """SELECT name AS teamName,
       unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) AS repositoryNameWithOwner
FROM teams WHERE name IN (SELECT teamName FROM teams_to_show)"""
_PAIRED = f"""SELECT b.teamName, p.* FROM pull_requests p
  JOIN ({_BRIDGE}) b ON p.repository.nameWithOwner = b.repositoryNameWithOwner"""

LEAD_TIME_PER_PULL_REQUEST_SQL = f"""
SELECT id, {_DAY} AS merge_day, {_SECS} AS lead_seconds, {_HRS} AS lead_hours, {_SECS} / 3600.0 AS lead_hours_exact
FROM pull_requests"""

RELEASE_LOG_SQL = f"""
SELECT id, repository.nameWithOwner AS repositoryNameWithOwner, mergedAt, {_DAY} AS merge_day, title,
       CASE WHEN {_TITLE} AND {_LABEL} THEN 'both' WHEN {_TITLE} THEN 'title' ELSE 'label' END AS matched_by,
       {_SECS} AS lead_seconds
FROM pull_requests WHERE {_REL}"""

DAILY_MERGE_COUNTS_SQL = f"""
SELECT {_DAY} AS date, count(*) AS "rows", count(*) FILTER (WHERE {_H}) AS non_bot_rows,
       count(*) FILTER (WHERE {_REL}) AS releases
FROM pull_requests GROUP BY 1"""

CODING_AND_REVIEW_TIME_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS "rows",
  quantile_cont(CAST(trunc((epoch_us(createdAt) - epoch_us(firstCommittedAt)) / 1000000.0) AS BIGINT), 0.5) / 3600.0
    AS coding_median_hours,
  quantile_cont(CAST(trunc((epoch_us(mergedAt) - epoch_us(createdAt)) / 1000000.0) AS BIGINT), 0.5) / 3600.0
    AS review_median_hours
FROM pull_requests WHERE {_H} GROUP BY 1"""

LEAD_TIME_BY_PR_SIZE_SQL = f"""
SELECT CASE WHEN additions + deletions < 10 THEN 'XS' WHEN additions + deletions < 100 THEN 'S'
            WHEN additions + deletions < 1000 THEN 'M' WHEN additions + deletions < 10000 THEN 'L'
            WHEN additions + deletions IS NOT NULL THEN 'XL' END AS size_class,
       count(*) AS "rows", quantile_cont({_SECS}, 0.5) / 3600.0 AS median_lead_hours,
       quantile_cont({_SECS}, 0.75) / 3600.0 AS p75_lead_hours
FROM pull_requests WHERE {_H} GROUP BY 1"""

REVIEW_COUNT_VS_LEAD_TIME_SQL = f"""
SELECT reviews.totalCount AS review_count, count(*) AS "rows", quantile_cont({_SECS}, 0.5) / 3600.0 AS median_lead_hours
FROM pull_requests WHERE {_H} GROUP BY 1"""

LEAD_TIME_BY_AUTHOR_SQL = f"""
SELECT author.login AS login, count(*) AS "rows", count(DISTINCT repository.nameWithOwner) AS repositories,
       quantile_cont({_HRS}, 0.5) AS median_lead_hours, quantile_cont({_HRS}, 0.9) AS p90_lead_hours
FROM pull_requests WHERE {_H} GROUP BY 1"""

TIME_BETWEEN_RELEASES_SQL = f"""
WITH inst AS (SELECT DISTINCT repository.nameWithOwner AS repo, mergedAt FROM pull_requests WHERE {_REL}),
gaps AS (SELECT repo, mergedAt,
  CAST(trunc((epoch_us(mergedAt) - epoch_us(lag(mergedAt) OVER (PARTITION BY repo ORDER BY mergedAt))) / 1000000.0)
       AS BIGINT) AS gap FROM inst)
SELECT repo AS repositoryNameWithOwner, count(*) AS releases, quantile_cont(gap, 0.5) / 3600.0 AS median_gap_hours,
       max(gap) / 3600.0 AS max_gap_hours, max(mergedAt) AS last_release
FROM gaps GROUP BY repo HAVING count(*) >= 2"""

FIRST_TIME_CONTRIBUTORS_SQL = f"""
WITH h AS (SELECT author.login AS login, mergedAt, repository.nameWithOwner AS repo FROM pull_requests
           WHERE {_H} AND author.login IS NOT NULL),
f AS (SELECT login, min(mergedAt) AS m FROM h GROUP BY login)
SELECT f.login, f.m AS first_merged_at, min(h.repo) AS first_repository,
       CAST(date_trunc('month', CAST(timezone('UTC', f.m) AS DATE)) AS DATE) AS first_month
FROM f JOIN h ON h.login = f.login AND h.mergedAt = f.m GROUP BY f.login, f.m"""

REPOSITORY_LEADERBOARD_MONTHLY_SQL = f"""
WITH c AS (SELECT {_MONTH} AS month, repository.nameWithOwner AS repo, count(*) AS pr_rows FROM pull_requests GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY pr_rows DESC, repo) AS INTEGER) AS rank,
       repo AS repositoryNameWithOwner, pr_rows
FROM c QUALIFY rank <= 10"""

BOT_SHARE_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS "rows", count(*) FILTER (WHERE author.typename = 'Bot') AS bot_rows,
       count(*) FILTER (WHERE author IS NULL OR author.typename IS NULL) AS no_author_rows,
       count(*) FILTER (WHERE author.typename = 'Bot') / count(*) AS bot_share
FROM pull_requests GROUP BY 1"""

BASE_BRANCH_BREAKDOWN_SQL = f"""
SELECT repository.nameWithOwner AS repositoryNameWithOwner, baseRefName, count(*) AS pr_rows,
       count(*) FILTER (WHERE {_TITLE} OR {_LABEL}) AS release_titled_rows
FROM pull_requests GROUP BY 1, 2"""

LABEL_USAGE_MONTHLY_SQL = f"""
WITH l AS (SELECT {_MONTH} AS month, unnest(list_distinct(labelNames)) AS label FROM pull_requests)
SELECT month, label, count(*) AS pr_rows FROM l WHERE label IS NOT NULL GROUP BY 1, 2"""

ORG_DELIVERY_SUMMARY_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month, count(*) FILTER (WHERE {_H}) AS merged_prs,
       quantile_cont({_SECS}, 0.5) FILTER (WHERE {_H}) / 3600.0 AS median_lead_hours,
       count(*) FILTER (WHERE {_REL}) AS releases, count(DISTINCT {_DAY}) FILTER (WHERE {_REL}) AS release_days
FROM pull_requests GROUP BY 1"""

RELEASE_FREQUENCY_WEEKLY_SQL = f"""
WITH r AS (SELECT {_WEEK} AS week_start, {_DAY} AS day, repository.nameWithOwner AS repo FROM pull_requests WHERE {_REL}),
c AS (SELECT week_start, count(*) AS releases, count(DISTINCT day) AS release_days, count(DISTINCT repo) AS repositories
      FROM r GROUP BY 1),
w AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM c)
SELECT w.week_start, coalesce(releases, 0) AS releases, coalesce(release_days, 0) AS release_days,
       coalesce(repositories, 0) AS repositories
FROM w LEFT JOIN c USING (week_start)"""

ROLLING_PR_SIZE_PERCENTILES_SQL = f"""
WITH input AS (SELECT {_DAY} AS day, additions + deletions AS size FROM pull_requests WHERE {_H}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM input)
SELECT c.date, count(*) AS pr_count, quantile_cont(size, 0.25) AS size_p25, quantile_cont(size, 0.5) AS size_median,
       quantile_cont(size, 0.75) AS size_p75
FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date GROUP BY c.date"""

ROLLING_LEAD_TIME_BY_REPOSITORY_SQL = f"""
WITH input AS (SELECT repository.nameWithOwner AS repo, {_DAY} AS day, {_HRS} AS hours FROM pull_requests WHERE {_H}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM input)
SELECT c.date, i.repo AS repositoryNameWithOwner, count(*) AS pr_count, quantile_cont(hours, 0.5) AS median_lead_hours
FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date GROUP BY c.date, i.repo"""

PROCESS_TIME_HISTORY_QUARTILES_SQL = f"""
WITH input AS (SELECT {_DAY} AS day, {_HRS} AS hours FROM pull_requests WHERE {_H}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM input),
w28 AS (SELECT c.date, count(*) AS pr_count, quantile_cont(hours, 0.25) AS p25, quantile_cont(hours, 0.5) AS median,
               quantile_cont(hours, 0.75) AS p75
        FROM cal c JOIN input i ON i.day BETWEEN c.date - 28 AND c.date GROUP BY c.date),
w7 AS (SELECT c.date, count(*) AS pr_count_7d, quantile_cont(hours, 0.25) AS p25_7d,
              quantile_cont(hours, 0.5) AS median_7d, quantile_cont(hours, 0.75) AS p75_7d
       FROM cal c JOIN input i ON i.day BETWEEN c.date - 7 AND c.date GROUP BY c.date)
SELECT date, pr_count, p25, median, p75, pr_count_7d, p25_7d, median_7d, p75_7d
FROM w28 JOIN w7 USING (date) ORDER BY date DESC"""

SLOWEST_PULL_REQUESTS_BY_TEAM_SQL = f"""
WITH p AS ({_PAIRED}),
per AS (SELECT teamName, id, max({_SECS}) AS lead_seconds FROM p WHERE {_H} AND {_SECS} IS NOT NULL GROUP BY 1, 2)
SELECT teamName, CAST(row_number() OVER (PARTITION BY teamName ORDER BY lead_seconds DESC, id) AS INTEGER) AS rank,
       id, lead_seconds
FROM per QUALIFY rank <= 10"""

RELEASE_FREQUENCY_BY_TEAM_WEEKLY_SQL = f"""
WITH p AS ({_PAIRED}),
c AS (SELECT teamName, {_WEEK} AS week_start, count(*) AS releases, count(DISTINCT {_DAY}) AS release_days
      FROM p WHERE {_REL} GROUP BY 1, 2),
w AS (SELECT teamName, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
             AS week_start FROM c GROUP BY teamName)
SELECT w.teamName, w.week_start, coalesce(releases, 0) AS releases, coalesce(release_days, 0) AS release_days
FROM w LEFT JOIN c USING (teamName, week_start)"""

MONTHLY_TEAM_SUMMARY_SQL = f"""
WITH p AS ({_PAIRED})
SELECT teamName, {_MONTH} AS month, count(*) FILTER (WHERE {_H}) AS merged_prs,
       count(*) FILTER (WHERE {_REL}) AS releases,
       quantile_cont({_HRS}, 0.5) FILTER (WHERE {_H}) AS median_lead_hours,
       count(DISTINCT author.login) FILTER (WHERE {_H}) AS authors
FROM p GROUP BY 1, 2"""

REPOSITORY_OWNERSHIP_COVERAGE_SQL = f"""
WITH b AS ({_BRIDGE}),
o AS (SELECT repositoryNameWithOwner AS repo, count(*) AS teams FROM b GROUP BY 1)
SELECT {_MONTH} AS month, count(*) AS "rows", count(o.repo) AS owned_rows, coalesce(sum(o.teams), 0) AS team_rows,
       count(o.repo) / count(*) AS owned_share
FROM pull_requests p LEFT JOIN o ON p.repository.nameWithOwner = o.repo GROUP BY 1"""

UNOWNED_REPOSITORY_ACTIVITY_SQL = f"""
WITH b AS ({_BRIDGE}),
a AS (SELECT unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) AS repo FROM teams)
SELECT repository.nameWithOwner AS repositoryNameWithOwner, count(*) AS pr_rows, min(mergedAt) AS first_merged,
       max(mergedAt) AS last_merged,
       EXISTS (SELECT 1 FROM a WHERE a.repo = p.repository.nameWithOwner) AS owned_by_other_team
FROM pull_requests p
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.repositoryNameWithOwner = p.repository.nameWithOwner)
GROUP BY repository.nameWithOwner"""

SHARED_REPOSITORY_REPORT_SQL = """
WITH f AS (SELECT DISTINCT name, unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) AS repo FROM teams),
s AS (SELECT repo, count(*) AS team_count, list_sort(list(name)) AS teams FROM f WHERE repo IS NOT NULL
      GROUP BY repo HAVING count(*) >= 2)
SELECT s.repo AS repositoryNameWithOwner, team_count, teams,
       (SELECT count(*) FROM pull_requests p WHERE p.repository.nameWithOwner = s.repo) AS pr_rows
FROM s"""

ALLOWLIST_MISMATCHES_SQL = r"""
WITH l AS (SELECT teamName, count(*) AS listed FROM teams_to_show GROUP BY 1)
SELECT teamName, listed, EXISTS (SELECT 1 FROM teams t WHERE t.name = l.teamName) AS matches_exactly,
  CASE WHEN EXISTS (SELECT 1 FROM teams t WHERE t.name = l.teamName) THEN NULL ELSE
    (SELECT CASE WHEN count(*) > 0 THEN array_to_string(list_sort(list(DISTINCT t.name)), ', ') END FROM teams t
     WHERE lower(regexp_replace(t.name, '^\s+|\s+$', '', 'g'))
         = lower(regexp_replace(l.teamName, '^\s+|\s+$', '', 'g'))) END AS loose_match
FROM l"""

LEAD_TIME_ANOMALIES_SQL = f"""
SELECT id, repository.nameWithOwner AS repositoryNameWithOwner, mergedAt, firstCommittedAt, {_SECS} AS lead_seconds,
       CASE WHEN firstCommittedAt IS NULL THEN 'missing_first_commit' ELSE 'negative' END AS issue
FROM pull_requests WHERE firstCommittedAt IS NULL OR firstCommittedAt > mergedAt"""

CAP_LABEL_LISTS_SQL = """
SELECT id, labelNames[1:100] AS labelNames, CAST(greatest(len(labelNames) - 100, 0) AS INTEGER) AS dropped_labels
FROM pull_requests"""

CAP_TEAM_REPOSITORIES_SQL = """
WITH t AS (SELECT name, coalesce(list_transform(repositories.nodes, lambda x: x.nameWithOwner), []) AS r FROM teams)
SELECT name, r[1:100] AS repositories, CAST(greatest(len(r) - 100, 0) AS INTEGER) AS dropped_repositories FROM t"""

FLATTEN_TEAM_REPOSITORIES_SQL = """
SELECT name AS teamName, unnest(list_transform(repositories.nodes, lambda x: x.nameWithOwner)) AS repositoryNameWithOwner
FROM teams"""

_DUP_COLS = [c for c in PULL_REQUEST_COLUMNS if c != "id"]
DUPLICATE_PULL_REQUEST_REPORT_SQL = (
    "WITH d AS (SELECT * FROM pull_requests WHERE id IN (SELECT id FROM pull_requests GROUP BY id HAVING count(*) > 1))\n"
    "SELECT id, count(*) AS copies, count(DISTINCT (" + ", ".join(PULL_REQUEST_COLUMNS) + ")) AS versions,\n"
    "  list_filter([" + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in sorted(_DUP_COLS)
    ) + "], lambda x: x IS NOT NULL) AS differing_columns\nFROM d GROUP BY id"
)


def _profile_sql() -> str:
    parts = []
    for name in PROFILED_FIELDS:
        if name in ("title", "id", "url", "baseRefName", "headRefName", "author.login", "author.typename",
                    "repository.nameWithOwner"):
            empty = f"count(*) FILTER (WHERE {name} = '')"
        elif name == "labelNames":
            empty = "count(*) FILTER (WHERE len(labelNames) = 0)"
        else:
            empty = "0"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS \"rows\", count(*) FILTER (WHERE {name} IS NULL) "
                     f"AS null_rows, CAST({empty} AS BIGINT) AS empty_rows FROM pull_requests")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()

TEAM_LEAD_TIME_RANKING_SQL = f"""
WITH input AS (SELECT teamName, {_DAY} AS day, {_HRS} AS hours FROM ({_PAIRED}) WHERE {_H}),
last AS (SELECT max(day) AS d FROM input),
w AS (SELECT i.teamName, count(*) AS pr_count, quantile_cont(hours, 0.5) AS median_lead_hours,
             count(*) FILTER (WHERE i.day >= last.d - 7) AS n7
      FROM input i, last WHERE i.day BETWEEN last.d - 28 AND last.d GROUP BY i.teamName)
SELECT teamName, pr_count, median_lead_hours, CAST(rank() OVER (ORDER BY median_lead_hours) AS INTEGER) AS rank
FROM w WHERE n7 > 0 AND median_lead_hours IS NOT NULL"""


# ---------------------------------------------------------------- working patterns


def merge_activity_by_weekday_hour(prs: DataFrame) -> DataFrame:
    """Merged rows per UTC weekday (1 = Monday) and hour, human and bot, to see when work lands."""
    ts = F.col("mergedAt")
    weekday = F.pmod(F.floor(F.unix_seconds(ts) / F.lit(86400)) + F.lit(3), F.lit(7)) + F.lit(1)
    hour = F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24))
    return prs.where(ts.isNotNull()).groupBy(weekday.cast("int").alias("weekday"), hour.cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_human()).alias("human_rows"),
        F.count_if(F.col("author.typename") == F.lit("Bot")).alias("bot_rows"),
    )


def unreviewed_merges_monthly(prs: DataFrame) -> DataFrame:
    """Monthly human merges and the share merged with no review, a review-coverage signal."""
    return (
        prs.where(is_human())
        .groupBy(month_start("mergedAt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("merged_prs"),
            F.count_if(F.coalesce(F.col("reviews.totalCount"), F.lit(0)) == 0).alias("unreviewed_prs"),
        )
        .withColumn("unreviewed_share", F.col("unreviewed_prs") / F.col("merged_prs"))
    )


MERGE_ACTIVITY_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(timezone('UTC', mergedAt)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', mergedAt)) AS INTEGER) AS hour,
       count(*) AS "rows", count(*) FILTER (WHERE {_H}) AS human_rows,
       count(*) FILTER (WHERE author.typename = 'Bot') AS bot_rows
FROM pull_requests WHERE mergedAt IS NOT NULL GROUP BY 1, 2"""

UNREVIEWED_MERGES_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS merged_prs,
       count(*) FILTER (WHERE coalesce(reviews.totalCount, 0) = 0) AS unreviewed_prs,
       count(*) FILTER (WHERE coalesce(reviews.totalCount, 0) = 0) / count(*) AS unreviewed_share
FROM pull_requests WHERE {_H} GROUP BY 1"""


def contributor_concentration_by_team_quarter(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per team and UTC quarter: human merges, authors, and the busiest author's share.

    A high share means one person carries the team's changes (a bus-factor
    signal). Rows are counted per author first; the busiest author per
    team-quarter (ties: smallest login) comes from a window limited to one
    row, which Spark applies before the shuffle.
    """
    paired = attach_teams(prs.where(is_human() & F.col("author.login").isNotNull()), bridge).select(
        "teamName", F.trunc(utc_day("mergedAt"), "quarter").alias("quarter"), F.col("author.login").alias("login")
    )
    per_author = paired.groupBy("teamName", "quarter", "login").agg(F.count(F.lit(1)).alias("n"))
    totals = per_author.groupBy("teamName", "quarter").agg(
        F.sum("n").alias("merged_prs"), F.count(F.lit(1)).alias("authors"))
    top = _top_k(per_author, ["teamName", "quarter"], [F.desc("n"), F.asc("login")], 1).select(
        "teamName", "quarter", F.col("login").alias("top_author"), F.col("n").alias("top_author_prs"))
    return totals.join(top, ["teamName", "quarter"]).select(
        "teamName", "quarter", F.col("merged_prs").cast("bigint"), "authors", "top_author", "top_author_prs",
        (F.col("top_author_prs") / F.col("merged_prs")).alias("top_author_share"))


CONTRIBUTOR_CONCENTRATION_BY_TEAM_QUARTER_SQL = f"""
WITH p AS (SELECT teamName, CAST(date_trunc('quarter', {_DAY}) AS DATE) AS quarter, author.login AS login
           FROM ({_PAIRED}) WHERE {_H} AND author.login IS NOT NULL),
a AS (SELECT teamName, quarter, login, count(*) AS n FROM p GROUP BY 1, 2, 3),
t AS (SELECT teamName, quarter, sum(n) AS merged_prs, count(*) AS authors FROM a GROUP BY 1, 2),
top AS (SELECT teamName, quarter, login AS top_author, n AS top_author_prs FROM a
        QUALIFY row_number() OVER (PARTITION BY teamName, quarter ORDER BY n DESC, login) = 1)
SELECT t.teamName, t.quarter, CAST(merged_prs AS BIGINT) AS merged_prs, authors, top_author, top_author_prs,
       top_author_prs / merged_prs AS top_author_share
FROM t JOIN top USING (teamName, quarter)"""
