"""Learned views of delivery data, trained and scored on Spark.

* Bot-author classifier: logistic regression (Spark MLlib) over per-login
  behaviour, trained on logins whose type is known, to flag accounts
  registered as users that behave like automation.
* Lead-time regression: a ridge-regularised linear model (Spark MLlib)
  predicting log lead time from size, reviews, and hashed repository,
  branch and author type, trained on earlier merges and scored on the
  latest ones. Hashed features keep it cheap with many
  repositories; deep tree ensembles overfit the repository index here.
* Lead-time forecast: per-team linear trends (``regr_slope`` and
  ``regr_intercept`` aggregates) over the recent daily 28-day series,
  extended a few weeks ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import lead_hours, lead_seconds, utc_day
from cadence.session import new_work_dir

# Patterns of automated changes: dependency bumps and generated branches.
AUTOMATION_TITLE = r"^(Bump |Update dependency |chore\(deps\)|\[Snyk\]|Auto-?merge)"
AUTOMATION_BRANCH = r"^(dependabot|renovate|deps|bot|auto)[/-]"
AUTOMATION_LABELS = ("dependencies", "automated", "bot")

LOGIN_FEATURES = [
    "log_rows", "bump_title_share", "bot_branch_share", "dep_label_share", "no_review_share",
    "log_median_size", "median_lead_hours_log", "repo_spread", "night_share", "login_says_bot",
]


def login_behaviour(prs: DataFrame) -> DataFrame:
    """Per author login: how its pull requests look, as model features, and its known type."""
    hour = F.hour(F.col("mergedAt"))
    labels = F.coalesce(F.col("labelNames"), F.array().cast("array<string>"))
    dep_label = F.exists(labels, lambda x: x.isin(*AUTOMATION_LABELS))
    size = F.col("additions") + F.col("deletions")
    authored = prs.where(F.col("author.login").isNotNull()).withColumn("login", F.col("author.login"))
    # Counted apart: beside a distinct count, Spark would make the summaries behind the medians for each login and repository.
    repositories = authored.select("login", F.col("repository.nameWithOwner").alias("name")).distinct().groupBy("login").agg(
        F.count("name").alias("_repos"))
    per_login = (
        authored.groupBy("login")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("author.typename").alias("typename"),
            F.avg(F.col("title").rlike(AUTOMATION_TITLE).cast("double")).alias("bump_title_share"),
            F.avg(F.coalesce(F.col("headRefName").rlike(AUTOMATION_BRANCH), F.lit(False)).cast("double"))
            .alias("bot_branch_share"),
            F.avg(dep_label.cast("double")).alias("dep_label_share"),
            F.avg((F.coalesce(F.col("reviews.totalCount"), F.lit(0)) == 0).cast("double")).alias("no_review_share"),
            F.percentile_approx(size, 0.5).alias("_median_size"),
            F.percentile_approx(lead_hours(), 0.5).alias("_median_lead"),
            F.avg(((hour < 6) | (hour >= 22)).cast("double")).alias("night_share"),
        )
        .join(repositories, "login")
    )
    return per_login.select(
        "login", "typename", "rows",
        F.log1p("rows").alias("log_rows"),
        "bump_title_share", "bot_branch_share", "dep_label_share", "no_review_share",
        F.log1p(F.greatest(F.coalesce("_median_size", F.lit(0)), F.lit(0))).alias("log_median_size"),
        F.log1p(F.greatest(F.coalesce("_median_lead", F.lit(0)), F.lit(0))).alias("median_lead_hours_log"),
        (F.col("_repos") / F.col("rows")).alias("repo_spread"),
        "night_share",
        F.lower(F.col("login")).rlike(r"(\[bot\]|bot$|-bot|_bot)").cast("double").alias("login_says_bot"),
    )


def bot_author_classifier(prs: DataFrame, threshold: float = 0.5, held_out: Column | None = None) -> DataFrame:
    """Per login: known type, probability of being automation, and whether the bot filter misses it.

    Trained on logins typed 'Bot' or 'User'; every login is scored. A login
    is flagged when it is not typed 'Bot' yet scores at least ``threshold``.
    Logins for which ``held_out`` is true are scored but not learnt from.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Scaling, fitting and scoring each read the features, so they are stored once.
    spark, path = prs.sparkSession, new_work_dir(prs.sparkSession, "login-behaviour")
    login_behaviour(prs).na.fill(0.0, LOGIN_FEATURES).write.parquet(path)
    feats = spark.read.parquet(path)
    labelled = feats.where(F.col("typename").isin("Bot", "User")).withColumn(
        "label", (F.col("typename") == "Bot").cast("double")
    )
    if held_out is not None:
        labelled = labelled.where(~held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=LOGIN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    model = pipeline.fit(labelled)
    scored = model.transform(feats).withColumn("bot_probability", vector_to_array("probability")[1])
    return scored.select(
        "login", "typename", "rows", "bot_probability",
        ((F.coalesce(F.col("typename"), F.lit("")) != "Bot") & (F.col("bot_probability") >= threshold))
        .alias("flagged"),
    )


REGRESSION_CATEGORIES = ["repo", "base", "typename"]
REGRESSION_NUMERIC = ["log_size", "reviews", "log_additions", "log_deletions"]


def regression_rows(prs: DataFrame) -> DataFrame:
    """Model inputs per stored row with a measurable lead time."""
    hours = lead_seconds() / F.lit(3600.0)
    return prs.where(F.col("firstCommittedAt").isNotNull()).select(
        "id", "mergedAt",
        F.coalesce(F.col("repository.nameWithOwner"), F.lit("(none)")).alias("repo"),
        F.coalesce(F.col("baseRefName"), F.lit("(none)")).alias("base"),
        F.coalesce(F.col("author.typename"), F.lit("(none)")).alias("typename"),
        F.log1p(F.greatest(F.col("additions") + F.col("deletions"), F.lit(0))).alias("log_size"),
        F.coalesce(F.col("reviews.totalCount"), F.lit(0)).cast("double").alias("reviews"),
        F.log1p(F.greatest(F.col("additions"), F.lit(0))).alias("log_additions"),
        F.log1p(F.greatest(F.col("deletions"), F.lit(0))).alias("log_deletions"),
        hours.alias("lead_hours"),
        F.log1p(F.greatest(hours, F.lit(0.0))).alias("label"),
    )


def lead_time_regression(prs: DataFrame, holdout: float = 0.2, reg: float = 0.1) -> DataFrame:
    """Predicted lead time of the latest merges from a model trained on the earlier ones.

    Rows merged before the (1 - holdout) quantile of merge time train a
    linear model of log(1 + hours); the later rows are scored. Returns id,
    merge day, actual and predicted hours and the absolute error.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.regression import LinearRegression

    rows = regression_rows(prs)
    cut = rows.agg(F.percentile_approx(F.unix_seconds("mergedAt"), 1.0 - holdout).alias("_cut"))
    split = rows.crossJoin(F.broadcast(cut)).withColumn("_train", F.unix_seconds("mergedAt") < F.col("_cut"))
    train, test = split.where("_train"), split.where(~F.col("_train"))
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=REGRESSION_CATEGORIES + REGRESSION_NUMERIC, outputCol="features", numFeatures=1 << 16),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, solver="l-bfgs"),
    ])
    model = pipeline.fit(train)
    predicted = F.expm1(F.col("prediction"))
    return model.transform(test).select(
        "id", utc_day("mergedAt").alias("merge_day"), "lead_hours",
        predicted.alias("predicted_lead_hours"),
        F.abs(predicted - F.greatest(F.col("lead_hours"), F.lit(0.0))).alias("abs_error"),
    )


def linear_forecast(series: DataFrame, keys: list[str], value: str, fit_days: int, horizon_weeks: int,
                    last_day: DataFrame | None = None) -> DataFrame:
    """Extend each key's recent daily series linearly, one point per week ahead.

    The trend is fitted over the last ``fit_days`` days of each key's series
    with the ``regr_slope`` and ``regr_intercept`` aggregates, in one grouped
    pass; x is the day number relative to the last day. That is each key's
    own, or the one in ``last_day`` (one row, ``_last``) for all keys; keys
    without a value in the days before it get no forecast.
    """
    if last_day is None:
        dated = series.join(series.groupBy(*keys).agg(F.max("date").alias("_last")), keys)
    else:
        dated = series.crossJoin(F.broadcast(last_day)).where(F.col("date") <= F.col("_last"))
    recent = dated.where(F.col("date") > F.date_sub("_last", fit_days)).withColumn(
        "_x", F.datediff("date", "_last").cast("double")
    )
    fits = recent.where(F.col(value).isNotNull()).groupBy(*keys, "_last").agg(
        F.regr_slope(F.col(value).cast("double"), "_x").alias("_slope"),
        F.regr_intercept(F.col(value).cast("double"), "_x").alias("_icpt"),
        F.avg(F.col(value).cast("double")).alias("_mean"),
        F.count(F.lit(1)).alias("fitted_days"),
    )
    weeks = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("horizon_week")
    ahead = fits.select(*keys, "_last", "_slope", "_icpt", "_mean", "fitted_days", weeks)
    x = (F.col("horizon_week") * 7).cast("double")
    forecast = F.coalesce(F.col("_icpt") + F.col("_slope") * x, F.col("_mean"))
    return ahead.select(
        *keys, "horizon_week", F.date_add("_last", F.col("horizon_week") * 7).alias("forecast_date"),
        forecast.alias("forecast"), "fitted_days",
    )


def lead_time_forecast(prs: DataFrame, bridge: DataFrame, fit_days: int = 90, horizon_weeks: int = 4) -> DataFrame:
    """Per allow-listed team: 28-day median lead time and release count forecast weeks ahead.

    All forecasts start from the last merge day of the data. The release
    series has no row for a day without releases in its window; here such a
    day counts 0.
    """
    from cadence.plans.marts import deploy_count_by_team_name, process_time_history_by_team_name

    lead = process_time_history_by_team_name(prs, bridge).select(
        "teamName", "date", F.col("time_to_merge_hours_median").alias("v")
    )
    counts = deploy_count_by_team_name(prs, bridge).select("teamName", "date", F.col("deploy_count").cast("double").alias("v"))
    last = prs.agg(F.max(utc_day("mergedAt")).alias("_last"))
    days = F.explode(F.sequence(F.date_sub("_last", fit_days - 1), F.col("_last"))).alias("date")
    every = counts.select("teamName").distinct().crossJoin(F.broadcast(last)).select("teamName", days)
    releases = every.join(counts, ["teamName", "date"], "left").na.fill(0.0, ["v"])
    out_lead = linear_forecast(lead, ["teamName"], "v", fit_days, horizon_weeks, last).withColumn(
        "metric", F.lit("median_lead_hours_28d"))
    out_rel = linear_forecast(releases, ["teamName"], "v", fit_days, horizon_weeks, last).withColumn(
        "metric", F.lit("release_count_28d"))
    both = out_lead.unionByName(out_rel)
    return both.select("teamName", "metric", "horizon_week", "forecast_date",
                       F.when(F.col("metric") == "release_count_28d", F.greatest(F.col("forecast"), F.lit(0.0)))
                       .otherwise(F.col("forecast")).alias("forecast"), "fitted_days")

