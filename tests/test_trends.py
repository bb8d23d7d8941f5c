"""Long-run lead time, against plain Python over the test tables and over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest

from cadence.functions.stretches import cut
from cadence.jobs import trends as jobs
from cadence.jobs.marts import process_time_by_team_name, teams_repositories_relation
from cadence.sources import tables
from tests.conftest import as_bag


def quarter(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def hours_by(spark, folder, period) -> dict:
    found = {}
    for r in process_time_by_team_name(spark, folder).select("teamName", "mergedAt", "process_time_hour").collect():
        if r["process_time_hour"] is not None:
            found.setdefault((r["teamName"], period(r["mergedAt"].date())), []).append(r["process_time_hour"])
    return found


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_confidence_intervals(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = {key: sorted(hours) for key, hours in hours_by(spark, folder, quarter).items()}
    got = {(r["teamName"], r["quarter"]): r for r in jobs.lead_time_confidence_by_team(spark, folder).collect()}
    assert got.keys() == groups.keys() and got
    for (team, start), v in groups.items():
        row, n = got[team, start], len(v)
        assert row["prs"] == n and row["median_lead_hours"] == np.median(v)
        if n < 6:
            assert row["low_hours"] is None and row["high_hours"] is None and row["changed"] is None
            continue
        c, r = (n + 1) / 2, math.sqrt(n)
        assert v[max(1, math.floor(c - 1.2 * r)) - 1] <= row["low_hours"] <= v[math.ceil(c - 0.75 * r) - 1]
        assert v[math.floor(c + 0.75 * r) - 1] <= row["high_hours"] <= v[min(n, math.ceil(c + 1.2 * r)) - 1]
        before = got.get((team, quarter(start - dt.timedelta(days=1))))
        apart = None
        if before is not None and before["low_hours"] is not None:
            apart = row["low_hours"] > before["high_hours"] or row["high_hours"] < before["low_hours"]
        assert row["changed"] == apart


def cheapest(weeks: list[list[float]]) -> list[int]:
    """Try every set of cuts."""
    every = np.concatenate(weeks)
    penalty = 3 * every.var() * math.log(len(every))
    found = []
    for chosen in range(2 ** (len(weeks) - 1)):
        cuts = [i + 1 for i in range(len(weeks) - 1) if chosen >> i & 1]
        parts = [np.concatenate(weeks[a:b]) for a, b in zip([0, *cuts], [*cuts, len(weeks)])]
        found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts), cuts))
    least = min(found)[0]
    return min((cuts for cost, cuts in found if cost <= least * (1 + 1e-9)), key=lambda x: (len(x), x))


def test_cuts_are_the_cheapest():
    random = np.random.RandomState(5)
    several = 0
    for _ in range(60):
        level = np.repeat(random.randint(0, 4, 3), 3)
        weeks = [np.log1p(random.poisson(3 * x + 1, random.randint(1, 6))) for x in level]
        if np.ptp(np.concatenate(weeks)) == 0:
            continue
        sums = [np.array([f(w) for w in weeks]) for f in (len, np.sum, lambda w: (w * w).sum())]
        want = cheapest(weeks)
        several += len(want) > 0
        assert cut(*sums) == want
    assert several > 10


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stretches_cover_each_history(spark, request, which):
    folder = request.getfixturevalue(which)
    weeks = hours_by(spark, folder, lambda day: day - dt.timedelta(days=day.weekday()))
    want = []
    for team in {team for team, _ in weeks}:
        dates = sorted(week for name, week in weeks if name == team)
        values = [np.log1p(np.maximum(weeks[team, week], 0)) for week in dates]
        sums = [np.array([f(w) for w in values], float) for f in (len, np.sum, lambda w: (w * w).sum())]
        cuts = cut(*sums) if np.ptp(np.concatenate(values)) else []
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(dates)]), 1):
            hours = sum((weeks[team, week] for week in dates[a:b]), [])
            want.append((team, i, dates[a], dates[b - 1], len(hours), float(np.median(hours))))
    assert want and as_bag(jobs.team_lead_time_shifts(spark, folder).collect()) == as_bag(want)
