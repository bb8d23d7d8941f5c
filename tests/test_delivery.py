"""Reports that credit past owners and that count unreviewed merges, against plain Python over the test tables and over made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from cadence.jobs import delivery as jobs
from cadence.jobs.marts import bridge
from cadence.plans import delivery, ingest
from cadence.schemas import TEAM_PAGES_SCHEMA
from cadence.sources import tables
from tests.builders import stored_df, stored_row, t
from tests.conftest import as_bag


def human(author) -> bool:
    return author is not None and author["typename"] is not None and author["typename"] != "Bot"


def whole_hours(row) -> int | None:
    return None if row["firstCommittedAt"] is None else int((row["mergedAt"] - row["firstCommittedAt"]) / dt.timedelta(hours=1))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lead_time_goes_to_the_owner_at_the_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    pages, allowed = tables.team_pages(spark, folder), {r["teamName"] for r in tables.teams_to_show(spark, folder).collect()}
    first = min((r["fetch_id"] for r in ingest.complete_team_fetches(pages).collect()), default=None)
    periods = {}
    for team, repo, fetch, since, until in ingest.repository_ownership_history(pages).collect():
        if team in allowed:
            periods.setdefault(repo, []).append((team, dt.datetime.min if fetch == first else since, until))
    found = {}
    for row in tables.pull_requests(spark, folder).collect():
        if human(row["author"]) and row["mergedAt"] is not None:
            own = periods.get(row["repository"] and row["repository"]["nameWithOwner"], [])
            for team in {team for team, since, until in own if since <= row["mergedAt"] and (until is None or row["mergedAt"] < until)}:
                gone = not any(other == team and until is None for other, _, until in own)
                found.setdefault((team, row["mergedAt"].date().replace(day=1)), []).append((whole_hours(row), gone))
    want = []
    for (team, month), rows in found.items():
        hours = [h for h, _ in rows if h is not None]
        want.append((team, month, len(rows), float(np.median(hours)) if hours else None, sum(gone for _, gone in rows)))
    assert want
    assert as_bag(jobs.lead_time_by_owner_at_merge(spark, folder).collect()) == as_bag(want)


def test_a_handed_over_repository(spark):
    def page(fetch, teams):
        nodes = [{"name": name, "repositories": {"nodes": [{"nameWithOwner": r} for r in repos]}} for name, repos in teams]
        text = json.dumps({"organization": {"teams": {"nodes": nodes, "pageInfo": {"endCursor": "c", "hasNextPage": False}}}})
        return fetch, fetch, 1, t(2024, fetch, 10), text

    pages = spark.createDataFrame([page(1, [("a", ["o/x"]), ("b", [])]), page(3, [("b", ["o/x"])])], TEAM_PAGES_SCHEMA)
    prs = stored_df(spark, [stored_row(f"p{i}", at, repo="o/x") for i, at in enumerate([t(2023, 5, 1), t(2024, 3, 9), t(2024, 3, 10), t(2024, 9, 1), None])])
    allowed = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "teamName string")
    got = {(r["teamName"], r["month"].isoformat()): (r["merged_prs"], r["handed_over_prs"]) for r in delivery.lead_time_by_owner_at_merge(prs, pages, allowed).collect()}
    assert got == {("a", "2023-05-01"): (1, 1), ("a", "2024-03-01"): (1, 1), ("b", "2024-03-01"): (1, 0), ("b", "2024-09-01"): (1, 0)}


def estimate(waits: list[tuple[int, bool]]) -> tuple[float | None, float]:
    """The least reviewed wait that half of the rows exceed no more, and the share reviewed within a day."""
    share, median, within = 1.0, None, 0.0
    for wait in sorted({w for w, reviewed in waits if reviewed}):
        share *= 1 - waits.count((wait, True)) / sum(w >= wait for w, _ in waits)
        median = wait / 3600 if median is None and share <= 0.5 + 1e-9 else median
        within = 1 - share if wait <= 86_400 else within
    return median, within


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_review_wait_counts_unreviewed_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    prs, reviews = tables.pull_requests(spark, folder), tables.read_table(spark, folder, "pr_reviews")
    by, teams, groups = {}, {}, {}
    for r in reviews.collect():
        if human(r["reviewer"]) and r["submittedAt"] is not None:
            by.setdefault(r["pullRequestId"], []).append((r["submittedAt"], r["reviewer"]["login"]))
    for r in bridge(spark, folder).collect():
        teams.setdefault(r["repositoryNameWithOwner"], []).append(r["teamName"])
    for row in prs.collect():
        if human(row["author"]):
            login, merged = row["author"]["login"], row["mergedAt"]
            first = min((at for at, who in by.get(row["id"], []) if merged is not None and at <= merged and (None in (who, login) or who != login)), default=None)
            until = first or merged
            for team in teams.get(row["repository"] and row["repository"]["nameWithOwner"], []):
                quarter = merged and dt.date(merged.year, 3 * ((merged.month - 1) // 3) + 1, 1)
                groups.setdefault((team, quarter), []).append((int((until - row["createdAt"]).total_seconds()), first is not None))
    want = [(*key, len(waits), sum(not reviewed for _, reviewed in waits), *estimate(waits)) for key, waits in groups.items()]
    assert as_bag(jobs.review_wait_estimate(spark, folder).collect()) == as_bag(want)


def test_review_wait_by_hand(spark):
    opened = t(2024, 1, 1)
    prs = stored_df(spark, [(f"p{hours}", "x", ("bob", "User"), "u", opened, opened + dt.timedelta(hours=hours), 1, 1, opened, 1, ("o/x",), "main", "h", (0,), [])
                            for hours in (2, 4, 9, 10)])
    reviews = spark.createDataFrame([("p9", ("ann", "User"), opened + dt.timedelta(hours=1)), ("p10", ("ann", "User"), opened + dt.timedelta(hours=3))],
                                    "pullRequestId string, reviewer struct<login:string,typename:string>, submittedAt timestamp")
    teams = spark.createDataFrame([("a", "o/x")], "teamName string, repositoryNameWithOwner string")
    (row,) = delivery.review_wait_estimate(prs, reviews, teams).collect()
    assert (row["rows"], row["unreviewed_rows"], row["median_wait_hours"]) == (4, 2, 3.0) and abs(row["reviewed_within_day"] - 0.625) < 1e-9
