"""The window operator against a brute-force computation, on generated rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence.operators.rolling import rolling_stats

BASE = dt.date(2024, 1, 1)


def interpolate(values, p):
    v = sorted(values)
    if not v:
        return None
    h = p * (len(v) - 1)
    lo, hi = v[math.floor(h)], v[math.ceil(h)]
    return lo + (h - math.floor(h)) * (hi - lo)


def brute(rows, lookbacks, probs, required):
    days = [d for d, _, _ in rows]
    start, end = min(days), max(days)
    out = {}
    keys = sorted({k for _, k, _ in rows})
    for k in keys:
        d = start
        while d <= end:
            result = []
            for n in lookbacks:
                window = [v for day, kk, v in rows if kk == k and d - dt.timedelta(days=n) <= day <= d]
                vals = [v for v in window if v is not None]
                result.append((len(window), None if not vals else [interpolate(vals, p) for p in probs]))
            if result[lookbacks.index(required)][0] > 0:
                out[(d, k)] = result
            d += dt.timedelta(days=1)
    return out


row = st.tuples(st.integers(0, 40), st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-5, 30)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_windows_match_brute_force(spark, data):
    rows = [(BASE + dt.timedelta(days=d), k, v) for d, k, v in data]
    df = spark.createDataFrame(rows, "day date, k string, v long")
    lookbacks, probs = [3, 10], [0.25, 0.5, 0.9]
    want = brute(rows, lookbacks, probs, 3)
    for bucket in (None, 7):
        got = {}
        for r in rolling_stats(df, "day", "v", keys=["k"], lookbacks=lookbacks, percentiles=probs,
                               require_rows_in=3, bucket=bucket).collect():
            got[(r["date"], r["k"])] = [(r[f"count_{n}"], r[f"pct_{n}"]) for n in lookbacks]
        assert set(got) == set(want)
        for key, expected in want.items():
            for (gc, gp), (wc, wp) in zip(got[key], expected):
                assert gc == wc
                if wp is None:
                    assert gp is None
                else:
                    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(gp, wp))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", None]), st.integers(0, 500)), min_size=1,
                max_size=300))
def test_split_groups_match_plain_computation(spark, data):
    from cadence.operators.quantiles import gaps_between, grouped_percentiles

    df = spark.createDataFrame(data, "g string, t long")
    got = {r["g"]: r["p"] for r in grouped_percentiles(df, ["g"], "t", [0.0, 0.37, 0.5, 1.0], "p").collect()}
    want = {}
    for g in {g for g, _ in data}:
        vals = [t for gg, t in data if gg == g]
        want[g] = [interpolate(vals, p) for p in (0.0, 0.37, 0.5, 1.0)]
    assert set(got) == set(want)
    for g in want:
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[g], want[g]))
    prev = {(r["g"], r["t"]): r["_prev"] for r in gaps_between(df.distinct(), ["g"], "t").collect()}
    for g in want:
        ordered = sorted({t for gg, t in data if gg == g})
        for i, t in enumerate(ordered):
            assert prev[(g, t)] == (ordered[i - 1] if i else None)
