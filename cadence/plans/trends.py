"""Lead time over the long run: what is chance, what has lastingly changed, and summaries for any period.

Medians interpolate at rank 0.5 * (n - 1) unless they come from sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import is_human, lead_hours, lead_seconds, utc_day, week_start
from cadence.functions.stretches import number_stretches
from cadence.operators.quantiles import join_null_safe, weighted_percentiles
from cadence.operators.teams import attach_teams
from cadence.plans.marts import HOUR

FEWEST = 6  # values that a 95 % interval for a median needs
SKETCH_SIZE = 2000  # keeps the rank error of merged sketches far below 1 %
PERIODS = ("month", "quarter", "year")


def _team_hours(prs: DataFrame, bridge: DataFrame, period: Column) -> DataFrame:
    """``teamName, period, hours, n``: how many of a team's pull requests took so many whole hours."""
    rows = attach_teams(prs.where(is_human()).select("repository", period.alias("period"), lead_hours().alias("hours")), bridge)
    return rows.where(F.col("hours").isNotNull()).groupBy("teamName", "period", "hours").agg(F.count(F.lit(1)).alias("n"))


def lead_time_confidence_by_team(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Quarterly median lead time per team with a 95 % confidence interval, and whether it left that of the quarter before.

    The interval lies between two of the sorted values: the number of values
    below the true median is binomial, so it is rarely further than 0.98 times
    the root of their number from half of them.
    """
    key = ["teamName", "quarter"]
    rows = _team_hours(prs, bridge, F.trunc(utc_day("mergedAt"), "quarter")).withColumnRenamed("period", "quarter")

    def rank(side: int):
        def position(n: Column) -> Column:
            at = (n - 1) / 2 + side * 0.98 * F.sqrt(n)
            return F.greatest(F.floor(at), F.lit(0)) if side < 0 else F.least(F.ceil(at), n - 1)
        return position

    found = weighted_percentiles(rows, key, "hours", {"_at": F.col("n")}, [0.5, rank(-1), rank(1)])
    out = join_null_safe(rows.groupBy(*key).agg(F.sum("n").alias("prs")), found, key)
    enough = F.col("prs") >= FEWEST
    out = out.select(*key, "prs", F.col("_at")[0].alias("median_lead_hours"),
                     F.when(enough, F.col("_at")[1]).alias("low_hours"), F.when(enough, F.col("_at")[2]).alias("high_hours"))
    earlier = Window.partitionBy("teamName").orderBy("quarter")
    follows = F.lag("quarter").over(earlier) == F.add_months("quarter", -3)
    apart = (F.col("low_hours") > F.lag("high_hours").over(earlier)) | (F.col("high_hours") < F.lag("low_hours").over(earlier))
    known = F.col("low_hours").isNotNull() & F.lag("low_hours").over(earlier).isNotNull()
    return out.withColumn("changed", F.when(follows & known, apart))


def team_lead_time_shifts(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each team's history cut into stretches of steady lead time.

    Hours are compared by their logarithm, so that a few very slow pull requests
    don't make a stretch of their own.
    """
    rows = _team_hours(prs.where(F.col("mergedAt").isNotNull()), bridge, week_start("mergedAt")).withColumnRenamed("period", "week")
    x, n = F.log1p(F.greatest("hours", F.lit(0))), F.col("n")
    weeks = rows.groupBy("teamName", "week").agg(
        F.sum("n").alias("n"), F.sum(n * x).alias("total"), F.sum(n * x * x).alias("squares"), F.min(x).alias("low"), F.max(x).alias("high"))
    numbered = weeks.groupBy("teamName").applyInPandas(number_stretches, "teamName string, week date, stretch int")
    key = ["teamName", "stretch"]
    placed = rows.join(numbered, ["teamName", "week"])
    spans = placed.groupBy(*key).agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.sum("n").alias("prs"))
    medians = weighted_percentiles(placed, key, "hours", {"_median": n}, [0.5])
    return spans.join(medians, key).select(*key, "first_week", "last_week", "prs", F.col("_median")[0].alias("median_lead_hours"))


def daily_lead_time(prs: DataFrame, bridge: DataFrame) -> DataFrame:
    """A mergeable summary of lead seconds per day for the organisation, each team and each repository.

    Pull requests are read once, for the repositories; the other summaries are
    merged from theirs. ``timed`` counts the rows that have a lead time.

    Returns:
        ``day, scope, name, pr_count, timed, sketch``.
    """
    lead = lead_seconds()
    by_repository = prs.where(is_human()).groupBy(utc_day("mergedAt").alias("day"), F.col("repository.nameWithOwner").alias("name")).agg(
        F.count(F.lit(1)).alias("pr_count"), F.count(lead).alias("timed"), F.kll_sketch_agg_bigint(lead, SKETCH_SIZE).alias("sketch"))
    organisation = merged_lead_time(by_repository.withColumn("name", F.lit("")), "day", "name")
    owned = attach_teams(by_repository.withColumn("repository", F.struct(F.col("name").alias("nameWithOwner"))).drop("name"), bridge)
    teams = merged_lead_time(owned.withColumnRenamed("teamName", "name"), "day", "name")
    scopes = {"organisation": organisation, "team": teams, "repository": by_repository.where(F.col("name").isNotNull())}
    first, *others = [rows.select("day", F.lit(scope).alias("scope"), "name", "pr_count", "timed", "sketch") for scope, rows in scopes.items()]
    for rows in others:
        first = first.unionByName(rows)
    return first


def merged_lead_time(summaries: DataFrame, *key: str | Column) -> DataFrame:
    """Summaries merged per key."""
    return summaries.groupBy(*key).agg(
        F.sum("pr_count").alias("pr_count"), F.sum("timed").alias("timed"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def lead_time_rollup(daily: DataFrame) -> DataFrame:
    """Lead time per month, quarter and year from daily summaries: exact counts, percentiles within 1 % of the ranks."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS])
    key = ["scope", "name", "period", "period_start"]
    merged = merged_lead_time(daily.withColumn("_in", F.explode(starts)).select("*", "_in.*"), *key)

    def hours(p: float) -> Column:
        return F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)) / HOUR)

    return merged.select(*key, "pr_count", hours(0.5).alias("median_hours"), hours(0.9).alias("p90_hours"))
