"""Laws of the window statistics, the sketched results and the plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import is_human, lead_hours, lead_seconds, utc_day
from cadence.jobs import marts as mart_jobs
from cadence.jobs import reports as report_jobs
from cadence.operators.rolling import rolling_stats
from cadence.plans import marts, reports
from cadence.sources import tables


def test_team_series_laws(spark, sf001):
    rows = mart_jobs.process_time_history_by_team_name(spark, sf001).collect()
    for r in rows:
        assert 0 < r["pr_count_7d"] <= r["pr_count"]
        if r["time_to_merge_hours_median"] is not None:
            assert r["time_to_merge_hours_25pctile"] <= r["time_to_merge_hours_median"] <= r[
                "time_to_merge_hours_75pctile"]


def test_input_order_does_not_matter(spark, sf0001):
    prs = tables.pull_requests(spark, sf0001)
    a = marts.process_time_history(prs).collect()
    b = marts.process_time_history(prs.repartition(7, F.rand(seed=3))).collect()
    assert sorted(a) == sorted(b)


def test_each_row_reaches_at_most_29_dates(spark):
    df = spark.createDataFrame([("2024-01-01", 1), ("2024-01-01", 2), ("2024-03-01", None)], "d string, v long")
    df = df.select(F.col("d").cast("date").alias("day"), "v")
    out = {r["date"]: (r["count_28"], r["pct_28"]) for r in rolling_stats(df, "day", "v").collect()}
    assert len([d for d in out if d.month == 1]) == 29
    assert out[min(out)] == (2, [1.5])
    march = [v for d, v in out.items() if d.month == 3]
    assert march == [(1, None)]


def _rank_bounds(values, p):
    v = sorted(values)
    n = len(v)
    a = max(1, math.floor((p - 0.01) * (n - 1)) + 1)
    b = min(n, math.ceil((p + 0.01) * (n - 1)) + 1)
    return v[a - 1], v[b - 1]


def test_approx_process_time_history_within_rank_bounds(spark, sf001):
    prs = tables.pull_requests(spark, sf001)
    got = {r["date"]: r for r in reports.approx_process_time_history(prs).collect()}
    exact = {r["date"]: r for r in marts.process_time_history(prs).collect()}
    assert set(got) == set(exact)
    rows = prs.where(is_human()).select(utc_day("mergedAt").alias("day"), lead_seconds().alias("s")).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], []).append(r["s"])
    import datetime as dt

    for day, r in list(got.items())[::37]:
        assert r["pr_count"] == exact[day]["pr_count"]
        window = [s for d in (day - dt.timedelta(days=i) for i in range(29)) for s in by_day.get(d, []) if s is not None]
        if not window:
            assert r["process_time_hour_median"] is None
            continue
        lo, hi = _rank_bounds(window, 0.5)
        assert lo <= r["process_time_hour_median"] * 3600 + 1e-6 and r["process_time_hour_median"] * 3600 - 1e-6 <= hi


def test_approx_repository_quantiles_within_rank_bounds(spark, sf001):
    prs = tables.pull_requests(spark, sf001)
    got = {r["repositoryNameWithOwner"]: r for r in reports.approx_lead_time_quantiles_by_repository(prs).collect()}
    values = {}
    for r in prs.where(is_human()).select(F.col("repository.nameWithOwner").alias("r"), lead_seconds().alias("s")).collect():
        values.setdefault(r["r"], []).append(r["s"])
    for repo, vals in values.items():
        assert got[repo]["rows"] == len(vals)
        vals = [v for v in vals if v is not None]
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            lo, hi = _rank_bounds(vals, p)
            assert lo - 1e-6 <= got[repo][col] * 3600 <= hi + 1e-6


def test_approx_team_quartiles_within_rank_bounds(spark, sf001):
    approx = {(r["date"], r["teamName"]): r for r in
              report_jobs.approx_process_time_history_by_team_name(spark, sf001).collect()}
    exact = {(r["date"], r["teamName"]): r for r in mart_jobs.process_time_history_by_team_name(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, r in approx.items():
        assert r["pr_count"] == exact[key]["pr_count"] and r["pr_count_7d"] == exact[key]["pr_count_7d"]
    prs = tables.pull_requests(spark, sf001)
    from cadence.operators.teams import attach_teams

    paired = attach_teams(prs.where(is_human()), mart_jobs.bridge(spark, sf001)).select(
        "teamName", utc_day("mergedAt").alias("day"), lead_hours().alias("h")).collect()
    by_team_day = {}
    for p in paired:
        by_team_day.setdefault((p["teamName"], p["day"]), []).append(p["h"])
    import datetime as dt

    for (day, team), r in list(approx.items())[::53]:
        for lookback, suffix in ((28, ""), (7, "_7d")):
            window = [h for i in range(lookback + 1) for h in by_team_day.get((team, day - dt.timedelta(days=i)), [])
                      if h is not None]
            for p, name in ((0.25, "25pctile"), (0.5, "median"), (0.75, "75pctile")):
                got = r[f"time_to_merge_hours{suffix}_{name}"]
                if not window:
                    assert got is None
                    continue
                lo, hi = _rank_bounds(window, p)
                assert lo - 1e-9 <= got <= hi + 1e-9


def test_approx_distinct_authors_exact_when_small(spark, sf001):
    got = {(r["teamName"], r["month"]): (r["authors"], r["rows"]) for r in
           report_jobs.approx_distinct_authors_by_team_month(spark, sf001).collect()}
    prs = tables.pull_requests(spark, sf001)
    bridge = mart_jobs.bridge(spark, sf001)
    from cadence.operators.teams import attach_teams

    paired = attach_teams(prs.where(is_human() & F.col("author.login").isNotNull()), bridge)
    exact = {(r["teamName"], r["month"]): (r["a"], r["n"]) for r in paired.groupBy(
        "teamName", F.trunc(utc_day("mergedAt"), "month").alias("month")).agg(
        F.count_distinct("author.login").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for key, (a, n) in exact.items():
        assert got[key][1] == n
        if a < 20:
            assert got[key][0] == a
        else:
            assert abs(got[key][0] - a) <= 0.05 * a


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_release_near_misses_follow_the_loose_rule(spark, request, which):
    import unicodedata

    prs = tables.pull_requests(spark, request.getfixturevalue(which))
    got = sorted(r["id"] for r in reports.release_near_misses(prs).collect())

    def fold(s):
        return None if s is None else unicodedata.normalize("NFKC", s).strip().lower()

    want = []
    for r in prs.collect():
        labels = r["labelNames"] or []
        exact = r["baseRefName"] in ("main", "master") and (
            (r["title"] or "").startswith(("Release ", "【リリース】")) or "Release" in labels or "release" in labels)
        loose = fold(r["baseRefName"]) in ("main", "master") and (
            (fold(r["title"]) or "").startswith(("release", "【リリース】")) or any(fold(x) == "release" for x in labels))
        if loose and not exact:
            want.append(r["id"])
    assert got == sorted(want) and len(want) > 0


def test_lead_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame([("2021-01-01 01:30:00", "2021-01-01 00:00:00"), ("2021-01-01 00:00:00",
                                "2021-01-01 01:30:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
    got = [tuple(r) for r in df.select(lead_seconds("a", "b"), lead_hours("a", "b")).collect()]
    assert got == [(-5400, -1), (5400, 1)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_results_do_not_depend_on_session_zone(spark, sf0001, zone):
    prs = tables.pull_requests(spark, sf0001)
    utc = reports.lead_time_per_pull_request(prs).collect()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = reports.lead_time_per_pull_request(prs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(utc) == sorted(other)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plans_stay_in_the_jvm(spark, sf001):
    for job in (mart_jobs.process_time_history, mart_jobs.process_time_history_by_team_name,
                mart_jobs.deploy_count_by_team_name):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = report_jobs.release_log(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(baseRefName" in plan or "PushedFilters: [IsNotNull(baseRefName)" in plan
    assert "reviews" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_broadcast_only_below_the_bound(spark):
    from cadence.operators.sizing import broadcast_if_small

    df = spark.range(5)
    hinted = broadcast_if_small(df, max_rows=10)._jdf.queryExecution().logical().toString()
    plain = broadcast_if_small(df, max_rows=3)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_ranking_for_a_given_day_equals_the_default(spark, sf001):
    default = report_jobs.team_lead_time_ranking(spark, sf001).collect()
    assert default
    last = mart_jobs.process_time_history_by_team_name(spark, sf001).agg(F.max("date")).first()[0]
    given = report_jobs.team_lead_time_ranking(spark, sf001, day=last).collect()
    assert sorted(map(tuple, given)) == sorted(map(tuple, default))
    earlier = report_jobs.team_lead_time_ranking(spark, sf001, day="2023-06-15").collect()
    series = {r["teamName"]: r for r in mart_jobs.process_time_history_by_team_name(spark, sf001)
              .where("date = DATE'2023-06-15'").collect()}
    assert {r["teamName"]: (r["pr_count"], r["median_lead_hours"]) for r in earlier} == {
        t: (r["pr_count"], r["time_to_merge_hours_median"]) for t, r in series.items()
        if r["time_to_merge_hours_median"] is not None}


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = report_jobs.slowest_pull_requests_by_team(spark, sf001)
    df.collect()
    lines = _plan(df).splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(teamName" in line]
    assert len(limits) >= 2 and exchanges
    assert any(limit > exchanges[0] for limit in limits)
