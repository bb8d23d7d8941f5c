"""Delivery reports beyond lead time: failed releases, time to restore, release contents and gaps, reviews, open work.

A fix is a revert or hotfix that landed in a repository. Exact medians
interpolate at rank 0.5 * (n - 1) and never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import is_human, is_release, lead_hours, lead_seconds, month_start, utc_day
from cadence.operators.quantiles import grouped_percentiles, join_null_safe, weighted_percentiles
from cadence.operators.sizing import broadcast_if_small
from cadence.operators.teams import attach_teams
from cadence.plans.ingest import complete_team_fetches, repository_ownership_history
from cadence.plans.reports import _BRIDGE, _DAY, _H, _HRS, _MONTH, _PAIRED, _REL, HOUR

DAY_SECONDS = 86_400
FAILED_WITHIN = DAY_SECONDS * 1_000_000  # microseconds


def _repo() -> Column:
    return F.col("repository.nameWithOwner")


def _median_hours(name: str) -> Column:
    return F.col(name)[0] / HOUR


def with_failed(prs: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``failed``: whether a fix landed in the row's repository within 24 hours after its merge.

    A fix can only reach the day it landed on and the day before, so fixes are
    listed under both and sorted in among the rows of their repository and day;
    each row then looks at the next fix only. Rows keep their number.
    """
    at, landed = F.unix_micros("mergedAt").alias("_at"), F.col("landedAt")
    near = fixes.where(F.col("repositoryNameWithOwner").isNotNull() & landed.isNotNull()).select(
        F.col("repositoryNameWithOwner").alias("_repo"), F.explode(F.array(utc_day(landed), F.date_sub(utc_day(landed), 1))).alias("_day"),
        F.unix_micros(landed).alias("_at"), F.unix_micros(landed).alias("_landed"))
    rows = prs.select("*", _repo().alias("_repo"), utc_day("mergedAt").alias("_day"), at, F.lit(None).cast("bigint").alias("_landed"))
    later = Window.partitionBy("_repo", "_day").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    soon = F.coalesce(F.min("_landed").over(later) <= F.col("_at") + FAILED_WITHIN, F.lit(False))
    return rows.unionByName(near, allowMissingColumns=True).withColumn("failed", soon).where("_landed IS NULL").select(*prs.columns, "failed")


def change_failure_rate(prs: DataFrame, fixes: DataFrame) -> DataFrame:
    """Monthly share of releases followed within a day by a revert or hotfix in the same repository."""
    releases = with_failed(prs.where(is_release()).select("repository", "mergedAt"), fixes)
    return releases.groupBy(month_start("mergedAt").alias("month")).agg(
        F.count(F.lit(1)).alias("releases"), F.count_if("failed").alias("failed_releases"),
        (F.count_if("failed") / F.count(F.lit(1))).alias("change_failure_rate"))


def restored_releases(prs: DataFrame, fixes: DataFrame) -> DataFrame:
    """``id, mergedAt, copies, restore_seconds`` of every release that a later fix names, up to the first such fix."""
    releases = prs.where(is_release()).groupBy("id", "mergedAt").agg(F.count(F.lit(1)).alias("copies"))
    named = fixes.select(F.col("fixedPullRequestId").alias("_id"), "landedAt").distinct()
    later = releases.join(named, (F.col("id") == F.col("_id")) & (F.col("landedAt") > F.col("mergedAt")))
    first = later.groupBy("id", "mergedAt", "copies").agg(F.min("landedAt").alias("_fixed"))
    return first.select("id", "mergedAt", "copies", lead_seconds("mergedAt", "_fixed").alias("restore_seconds"))


def time_to_restore(prs: DataFrame, fixes: DataFrame) -> DataFrame:
    """Monthly time from a faulty release to the revert or hotfix that mended it."""
    found = restored_releases(prs, fixes).select(month_start("mergedAt").alias("month"), "copies", "restore_seconds")
    counts = found.groupBy("month").agg(F.sum("copies").alias("restored_releases"), F.max("restore_seconds").alias("_max"))
    median = weighted_percentiles(found, ["month"], "restore_seconds", {"_median": F.col("copies")}, [0.5])
    return join_null_safe(counts, median, ["month"]).select(
        "month", "restored_releases", _median_hours("_median").alias("median_restore_hours"),
        (F.col("_max") / HOUR).alias("max_restore_hours"))


def delivery_scorecard_by_team(prs: DataFrame, fixes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Quarterly lead time, release frequency, change failure rate and time to restore of each allow-listed team."""
    key = ["teamName", "quarter"]
    quarter = F.trunc(utc_day("mergedAt"), "quarter").alias("quarter")
    release = F.coalesce(is_release(), F.lit(False))
    rows = with_failed(prs.select("repository", "mergedAt", is_human().alias("human"), release.alias("release"),
                                  F.when(is_human(), lead_hours()).alias("hours")), fixes)
    paired = attach_teams(rows, bridge).select("teamName", quarter, "human", "release", "failed", "hours")
    counts = paired.groupBy(*key).agg(
        F.count_if("human").alias("merged_prs"), F.count_if("release").alias("releases"),
        F.count_if(F.col("release") & F.col("failed")).alias("_failed"))
    repositories = prs.where(is_release()).select("id", "mergedAt", "repository")
    restored = repositories.join(restored_releases(prs, fixes).drop("copies"), ["id", "mergedAt"])
    restore = attach_teams(restored, bridge).select("teamName", quarter, "restore_seconds")
    out = join_null_safe(counts, grouped_percentiles(paired, key, "hours", [0.5], "_lead"), key, "left")
    out = join_null_safe(out, grouped_percentiles(restore, key, "restore_seconds", [0.5], "_restore"), key, "left")
    return out.select(*key, "merged_prs", F.col("_lead")[0].alias("median_lead_hours"), "releases",
                      F.when(F.col("releases") > 0, F.col("_failed") / F.col("releases")).alias("change_failure_rate"),
                      _median_hours("_restore").alias("median_restore_hours"))


def open_pull_requests_by_team(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Daily number and age of pull requests still open at the end of the day in each allow-listed team.

    Only merged pull requests are stored, so those never merged do not count.
    """
    first, last = utc_day("createdAt"), F.date_sub(utc_day("mergedAt"), 1)
    rows = prs.where(is_human()).where(first <= last).select("repository", "createdAt", first.alias("_first"), last.alias("_last"))
    key = ["date", "teamName"]
    days = attach_teams(rows, bridge).select("teamName", "createdAt", F.explode(F.sequence("_first", "_last")).alias("date"))
    midnight = F.timestamp_seconds((F.unix_date("date") + 1).cast("bigint") * 86400)
    aged = days.select(*key, lead_seconds("createdAt", midnight).alias("age")).groupBy(*key, "age").agg(F.count(F.lit(1)).alias("n"))
    counts = aged.groupBy(*key).agg(F.sum("n").alias("open_prs"), F.max("age").alias("_max"))
    median = weighted_percentiles(aged, key, "age", {"_median": F.col("n")}, [0.5])
    return join_null_safe(counts, median, key).select(
        *key, "open_prs", _median_hours("_median").alias("median_age_hours"), (F.col("_max") / HOUR).alias("max_age_hours"))


def with_next_release(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``released_at``: the first release of a row's repository at or after its merge, NULL if none.

    It is looked up within the month first, then among the first releases of
    later months, so a busy repository spans many tasks.

    Args:
        rows: any rows with ``repo, month, mergedAt``.
        releases: ``repo, month, released_at``.
    """
    events = rows.withColumn("released_at", F.lit(None).cast("timestamp")).unionByName(
        releases.select("repo", "month", F.col("released_at").alias("mergedAt"), "released_at"), allowMissingColumns=True)
    ahead = Window.partitionBy("repo", "month").orderBy(F.desc("mergedAt")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    soon = events.withColumn("_soon", F.min("released_at").over(ahead)).where("released_at IS NULL")

    months = events.groupBy("repo", "month").agg(F.min("released_at").alias("first"))
    beyond = Window.partitionBy("repo").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    later = months.select("repo", "month", F.min("first").over(beyond).alias("_later"))
    return soon.join(later, ["repo", "month"], "left").select(*rows.columns, F.coalesce("_soon", "_later").alias("released_at"))


def release_contents(prs: DataFrame) -> DataFrame:
    """What each release shipped: pull requests merged in its repository since the release before, and their wait."""
    rows = prs.where(_repo().isNotNull()).select(
        "id", _repo().alias("repo"), "mergedAt", month_start("mergedAt").alias("month"), F.coalesce(is_release(), F.lit(False)).alias("release"))
    releases = rows.where("release").select("repo", "month", F.col("mergedAt").alias("released_at")).distinct()
    released_ids = prs.where(is_release()).select("id").distinct()
    cargo = rows.where(~F.col("release")).join(released_ids, "id", "left_anti").select("id", "repo", "month", "mergedAt").distinct()

    shipped = with_next_release(cargo, releases).where(F.col("released_at").isNotNull())

    key = ["repo", "released_at"]
    lists = shipped.groupBy(*key).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    waits = grouped_percentiles(shipped, key, lead_seconds("mergedAt", "released_at"), [0.5], "_wait")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return releases.select(*key).join(lists, key, "left").join(waits, key, "left").select(
        F.col("repo").alias("repositoryNameWithOwner"), "released_at", F.size(ids).cast("bigint").alias("pull_requests"),
        ids.alias("pull_request_ids"), _median_hours("_wait").alias("median_wait_hours"))


def commit_to_release_time_by_team(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Monthly time from the first commit, and from the merge, to the release that shipped the change, per team.

    Releases themselves are left out. A pull request without a later release in
    its repository is unshipped.
    """
    key = ["teamName", "month"]
    month = month_start("mergedAt").alias("month")
    releases = prs.where(is_release() & F.col("mergedAt").isNotNull())
    times = releases.select(_repo().alias("repo"), month, F.col("mergedAt").alias("released_at")).distinct()
    rows = prs.where(is_human() & _repo().isNotNull()).select("id", "repository", "firstCommittedAt", "mergedAt", _repo().alias("repo"), month).join(
        prs.where(is_release()).select("id").distinct(), "id", "left_anti")
    paired = attach_teams(with_next_release(rows, times), bridge).select(
        *key, F.col("released_at").isNotNull().alias("shipped"), lead_seconds("firstCommittedAt", "released_at").alias("lead"),
        lead_seconds("mergedAt", "released_at").alias("waiting"))
    out = paired.groupBy(*key).agg(F.count_if("shipped").alias("shipped_prs"), F.count_if(~F.col("shipped")).alias("unshipped_prs"))
    for name in ("lead", "waiting"):
        out = join_null_safe(out, grouped_percentiles(paired, key, name, [0.5], f"_{name}"), key, "left")
    return out.select(*key, "shipped_prs", "unshipped_prs", *[_median_hours(f"_{name}").alias(f"{name}_median_hours") for name in ("lead", "waiting")])


def release_train_gaps(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Runs of days without any release per team, between its first and last release."""
    days = attach_teams(prs.where(is_release()).select("repository", utc_day("mergedAt").alias("day")).distinct(), bridge).select(
        "teamName", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("teamName").orderBy("day"))
    return days.withColumn("_before", before).where(F.datediff("day", "_before") > 1).select(
        "teamName", F.date_add("_before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "_before") - 1).cast("bigint").alias("gap_days"))


def with_first_review(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Human-authored rows with ``_first``, the time of the first review by another person up to the merge."""
    rows = prs.where(is_human()).select("id", "repository", "createdAt", "mergedAt", F.col("author.login").alias("login"))
    by = reviews.where(is_human("reviewer") & F.col("submittedAt").isNotNull()).select(
        F.col("pullRequestId").alias("_id"), F.col("reviewer.login").alias("_by"), "submittedAt")
    other = F.coalesce(F.col("login") != F.col("_by"), F.lit(True))
    version = ["id", "mergedAt", "login"]
    first = rows.select(*version).distinct().join(
        by, (F.col("id") == F.col("_id")) & (F.col("submittedAt") <= F.col("mergedAt")) & other).groupBy(*version).agg(
        F.min("submittedAt").alias("_first"))
    return join_null_safe(rows, first, version, "left")


def review_turnaround(prs: DataFrame, reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per team and month, median time from opening to the first review by another person, and from there to the merge."""
    key = ["teamName", "month"]
    paired = attach_teams(with_first_review(prs, reviews), bridge).select(
        "teamName", month_start("mergedAt").alias("month"), F.col("_first").isNotNull().alias("reviewed"),
        lead_seconds("createdAt", "_first").alias("waiting"), lead_seconds("_first", "mergedAt").alias("iterating"))
    out = paired.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.count_if("reviewed").alias("reviewed_rows"))
    for name in ("waiting", "iterating"):
        out = join_null_safe(out, grouped_percentiles(paired, key, name, [0.5], f"_{name}"), key, "left")
    return out.select(*key, "rows", "reviewed_rows", _median_hours("_waiting").alias("waiting_median_hours"),
                      _median_hours("_iterating").alias("iterating_median_hours"))


def lead_time_by_owner_at_merge(prs: DataFrame, team_pages: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Monthly lead time of each allow-listed team, over the pull requests whose repository it owned when they merged.

    Ownership before the first complete team listing is taken to be as in that
    listing. ``handed_over_prs`` counts the pull requests of repositories that
    the team no longer owns.
    """
    owned = Window.partitionBy("teamName", "_repo")
    listings = complete_team_fetches(team_pages).agg(F.min("fetch_id").alias("_first"))
    names = allowlist.select("teamName").where(F.col("teamName").isNotNull()).distinct()
    # A row per team, repository and change of owner.
    periods = repository_ownership_history(team_pages).join(broadcast_if_small(names), "teamName", "left_semi").crossJoin(
        F.broadcast(listings)).select(
        "teamName", F.col("repositoryNameWithOwner").alias("_repo"), F.when(F.col("first_fetch_id") > F.col("_first"), F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to")).withColumn("handed_over", ~F.max(F.col("_to").isNull()).over(owned))
    merged = F.col("mergedAt")
    then = F.coalesce(merged >= F.col("_from"), F.lit(True)) & F.coalesce(merged < F.col("_to"), F.lit(True))
    rows = prs.where(is_human() & merged.isNotNull()).select("repository", "mergedAt", lead_hours().alias("hours"))
    credited = rows.join(broadcast_if_small(periods), (_repo() == F.col("_repo")) & then).select(
        "teamName", month_start("mergedAt").alias("month"), "hours", "handed_over")
    key = ["teamName", "month"]
    counts = credited.groupBy(*key).agg(F.count(F.lit(1)).alias("merged_prs"), F.count_if("handed_over").alias("handed_over_prs"))
    return join_null_safe(counts, grouped_percentiles(credited, key, "hours", [0.5], "_lead"), key, "left").select(
        *key, "merged_prs", F.col("_lead")[0].alias("median_lead_hours"), "handed_over_prs")


def review_wait_estimate(prs: DataFrame, reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Quarterly wait for a first review per team, with unreviewed pull requests counted as waits that the merge cut short.

    The product-limit estimate: of the pull requests still waiting after some
    time, it takes the share that is reviewed just then. The product of the
    shares that go on waiting tells how many wait longer.
    """
    key = ["teamName", "quarter"]
    waits = attach_teams(with_first_review(prs, reviews), bridge).select(
        "teamName", F.trunc(utc_day("mergedAt"), "quarter").alias("quarter"), F.col("_first").isNotNull().alias("reviewed"),
        lead_seconds("createdAt", F.coalesce("_first", "mergedAt")).alias("wait")).groupBy(*key, "wait").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("reviewed").alias("ended"))
    totals = waits.groupBy(*key).agg(F.sum("n").alias("rows"), (F.sum("n") - F.sum("ended")).alias("unreviewed_rows"))
    upto = Window.partitionBy(*key).orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    waiting = F.col("rows") - F.sum("n").over(upto) + F.col("n")
    each = join_null_safe(waits, totals, key).withColumn("_share", 1 - F.col("ended") / waiting)
    # The logarithm of 0 is replaced by one whose power is 0.
    longer = F.exp(F.sum(F.when(F.col("_share") > 0, F.log("_share")).otherwise(F.lit(-1e4))).over(upto))
    return each.withColumn("_longer", longer).groupBy(*key, "rows", "unreviewed_rows").agg(
        (F.min(F.when((F.col("ended") > 0) & (F.col("_longer") <= 0.5 + 1e-9), F.col("wait"))) / HOUR).alias("median_wait_hours"),
        (1 - F.coalesce(F.min(F.when(F.col("wait") <= DAY_SECONDS, F.col("_longer"))), F.lit(1.0))).alias("reviewed_within_day"))


# ---------------------------------------------------------------- DuckDB statements

_RELEASES = f"SELECT id, repository.nameWithOwner AS repo, mergedAt FROM pull_requests WHERE {_REL}"
_FAILED = """EXISTS (SELECT 1 FROM fixes f WHERE f.repositoryNameWithOwner = repo AND f.landedAt > mergedAt
                     AND f.landedAt <= mergedAt + INTERVAL 24 HOUR)"""
_FIXED = "(SELECT min(landedAt) FROM fixes f WHERE f.fixedPullRequestId = id AND f.landedAt > mergedAt)"


def _seconds(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


CHANGE_FAILURE_RATE_SQL = f"""
WITH r AS (SELECT {_MONTH} AS month, {_FAILED} AS failed FROM ({_RELEASES}))
SELECT month, count(*) AS releases, count(*) FILTER (WHERE failed) AS failed_releases,
       count(*) FILTER (WHERE failed) / count(*) AS change_failure_rate
FROM r GROUP BY 1"""

TIME_TO_RESTORE_SQL = f"""
WITH r AS (SELECT mergedAt, {_FIXED} AS fixed FROM ({_RELEASES}))
SELECT {_MONTH} AS month, count(*) AS restored_releases, quantile_cont({_seconds('mergedAt', 'fixed')}, 0.5) / 3600 AS median_restore_hours,
       max({_seconds('mergedAt', 'fixed')}) / 3600 AS max_restore_hours
FROM r WHERE fixed IS NOT NULL GROUP BY 1"""

DELIVERY_SCORECARD_BY_TEAM_SQL = f"""
WITH p AS (SELECT teamName, CAST(date_trunc('quarter', {_DAY}) AS DATE) AS quarter, coalesce({_H}, false) AS human, {_HRS} AS hours,
                  coalesce({_REL}, false) AS release, mergedAt, {_FAILED} AS failed, {_FIXED} AS fixed
           FROM (SELECT *, repository.nameWithOwner AS repo FROM ({_PAIRED})))
SELECT teamName, quarter, count(*) FILTER (WHERE human) AS merged_prs, quantile_cont(hours, 0.5) FILTER (WHERE human) AS median_lead_hours,
       count(*) FILTER (WHERE release) AS releases,
       count(*) FILTER (WHERE release AND failed) / nullif(count(*) FILTER (WHERE release), 0) AS change_failure_rate,
       quantile_cont({_seconds('mergedAt', 'fixed')}, 0.5) FILTER (WHERE release AND fixed IS NOT NULL) / 3600 AS median_restore_hours
FROM p GROUP BY 1, 2"""

OPEN_PULL_REQUESTS_BY_TEAM_SQL = f"""
WITH p AS (SELECT teamName, createdAt, mergedAt, CAST(timezone('UTC', createdAt) AS DATE) AS first, {_DAY} AS last FROM ({_PAIRED}) WHERE {_H}),
d AS (SELECT teamName, createdAt, mergedAt, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM p),
m AS (SELECT *, timezone('UTC', CAST(date + 1 AS TIMESTAMP)) AS midnight FROM d)
SELECT date, teamName, count(*) AS open_prs, quantile_cont({_seconds('createdAt', 'midnight')}, 0.5) / 3600 AS median_age_hours,
       max({_seconds('createdAt', 'midnight')}) / 3600 AS max_age_hours
FROM m WHERE createdAt < midnight AND mergedAt >= midnight GROUP BY 1, 2"""

RELEASE_CONTENTS_SQL = f"""
WITH r AS (SELECT DISTINCT repo, mergedAt AS released_at FROM ({_RELEASES}) WHERE repo IS NOT NULL),
c AS (SELECT DISTINCT id, repository.nameWithOwner AS repo, mergedAt FROM pull_requests
      WHERE id NOT IN (SELECT id FROM ({_RELEASES}))),
s AS (SELECT id, repo, mergedAt, (SELECT min(released_at) FROM r WHERE r.repo = c.repo AND released_at >= c.mergedAt) AS released_at FROM c)
SELECT r.repo AS repositoryNameWithOwner, r.released_at, count(DISTINCT id) AS pull_requests,
       coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), []) AS pull_request_ids,
       quantile_cont({_seconds('s.mergedAt', 'r.released_at')}, 0.5) FILTER (WHERE id IS NOT NULL) / 3600 AS median_wait_hours
FROM r LEFT JOIN s ON r.repo = s.repo AND r.released_at = s.released_at GROUP BY 1, 2"""

COMMIT_TO_RELEASE_TIME_BY_TEAM_SQL = f"""
WITH r AS (SELECT DISTINCT repo, mergedAt AS released_at FROM ({_RELEASES})),
p AS (SELECT teamName, {_MONTH} AS month, firstCommittedAt, mergedAt,
             (SELECT min(released_at) FROM r WHERE r.repo = q.repository.nameWithOwner AND released_at >= q.mergedAt) AS released_at
      FROM ({_PAIRED}) q WHERE {_H} AND NOT EXISTS (SELECT 1 FROM ({_RELEASES}) x WHERE x.id = q.id))
SELECT teamName, month, count(released_at) AS shipped_prs, count(*) - count(released_at) AS unshipped_prs,
       quantile_cont({_seconds('firstCommittedAt', 'released_at')}, 0.5) / 3600 AS lead_median_hours,
       quantile_cont({_seconds('mergedAt', 'released_at')}, 0.5) / 3600 AS waiting_median_hours
FROM p GROUP BY 1, 2"""

RELEASE_TRAIN_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT teamName, {_DAY} AS day FROM ({_PAIRED}) WHERE {_REL}),
g AS (SELECT teamName, day, lag(day) OVER (PARTITION BY teamName ORDER BY day) AS before FROM d)
SELECT teamName, before + 1 AS gap_start, day - 1 AS gap_end, CAST(day - before - 1 AS BIGINT) AS gap_days FROM g WHERE day - before > 1"""

REVIEW_TURNAROUND_SQL = f"""
WITH p AS (SELECT teamName, {_MONTH} AS month, createdAt, mergedAt,
                  (SELECT min(submittedAt) FROM pr_reviews v WHERE v.pullRequestId = q.id AND submittedAt <= q.mergedAt
                   AND v.reviewer.typename <> 'Bot' AND coalesce(v.reviewer.login <> q.author.login, true)) AS first
           FROM ({_PAIRED}) q WHERE {_H})
SELECT teamName, month, count(*) AS "rows", count(first) AS reviewed_rows,
       quantile_cont({_seconds('createdAt', 'first')}, 0.5) / 3600 AS waiting_median_hours,
       quantile_cont({_seconds('first', 'mergedAt')}, 0.5) / 3600 AS iterating_median_hours
FROM p GROUP BY 1, 2"""
