"""The five marts on the hand-worked fixture."""

from __future__ import annotations

import pytest

from cadence.operators.teams import teams_repositories_relation
from cadence.plans import marts
from tests import golden as G


@pytest.fixture(scope="module")
def inputs(spark):
    prs = G.pull_requests(spark)
    bridge = teams_repositories_relation(G.teams(spark), G.allowlist(spark))
    return prs, bridge


def test_bridge_has_four_pairs(inputs):
    _, bridge = inputs
    assert sorted(tuple(r) for r in bridge.collect()) == [
        ("alpha", "acme/a"), ("alpha", "acme/shared"), ("beta", "acme/b"), ("beta", "acme/shared")]


def test_process_time_history(inputs):
    prs, _ = inputs
    got = {r["date"]: (r["pr_count"], r["process_time_hour_median"]) for r in marts.process_time_history(prs).collect()}
    want = {}
    for d in G.days(1, 1, 1, 8):
        want[d] = (2, 2.75)
    for d in G.days(1, 9, 1, 28):
        want[d] = (3, 4.0)
    want[G.days(1, 29, 1, 29)[0]] = (4, 3.0)
    want[G.days(1, 30, 1, 30)[0]] = (3, 2.0)
    assert got == want


def test_process_time_history_is_newest_first(inputs):
    prs, _ = inputs
    dates = [r["date"] for r in marts.process_time_history(prs).collect()]
    assert dates == sorted(dates, reverse=True)


def test_deploy_count(inputs):
    prs, _ = inputs
    got = {r["date"]: (r["deploy_count"], r["time_to_deploy_hour_median"])
           for r in marts.deploy_count(prs, G.AS_OF).collect()}
    want = {G.days(1, 1, 1, 1)[0]: (2, 2.75)}
    for d in G.days(1, 2, 1, 29):
        want[d] = (3, 1.5)
    want[G.days(1, 30, 1, 30)[0]] = (1, 3599 / 3600)
    for d in G.days(3, 15, 3, 20):
        want[d] = (1, None)
    assert got == want


def test_deploy_count_before_first_release_is_empty(inputs):
    prs, _ = inputs
    assert marts.deploy_count(prs, "2020-12-31").count() == 0


def test_process_time_by_team_name(inputs):
    prs, bridge = inputs
    got = sorted((r["teamName"], r["id"], r["process_time_hour"])
                 for r in marts.process_time_by_team_name(prs, bridge).collect())
    assert got == [("alpha", "1", 1), ("alpha", "2", 4), ("alpha", "6", -1), ("beta", "2", 4), ("beta", "4", 10)]


def test_process_time_history_by_team_name(inputs):
    prs, bridge = inputs
    rows = marts.process_time_history_by_team_name(prs, bridge).collect()
    got = {(r["teamName"], r["date"]): tuple(r)[2:] for r in rows}
    want = {}
    for d in G.days(1, 1, 1, 8):
        want[("alpha", d)] = (2, 2.5, 1.75, 3.25, 2, 2.5, 1.75, 3.25)
        want[("beta", d)] = (1, 4.0, 4.0, 4.0, 1, 4.0, 4.0, 4.0)
    want[("alpha", G.days(1, 30, 1, 30)[0])] = (1, -1.0, -1.0, -1.0, 1, -1.0, -1.0, -1.0)
    for d in G.days(1, 9, 1, 16):
        want[("beta", d)] = (2, 7.0, 5.5, 8.5, 1, 10.0, 10.0, 10.0)
    assert got == want


def test_deploy_count_by_team_name(inputs):
    prs, bridge = inputs
    rows = marts.deploy_count_by_team_name(prs, bridge, G.AS_OF).collect()
    got = {(r["teamName"], r["date"]): (r["deploy_count"], r["process_time_hours_median"],
                                        r["time_to_merge_hours_median"]) for r in rows}
    want = {("alpha", G.days(1, 1, 1, 1)[0]): (2, 2.5, 2.5), ("alpha", G.days(1, 30, 1, 30)[0]): (1, 0.0, 0.0)}
    for d in G.days(1, 2, 1, 29):
        want[("alpha", d)] = (3, 1.0, 1.0)
    for d in G.days(1, 1, 1, 29):
        want[("beta", d)] = (1, 4.0, 4.0)
    assert got == want
