"""Graph components against union-find; learned views against simple baselines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.jobs import graphs as graph_jobs
from cadence.operators import graph
from cadence.plans import graphs, models
from cadence.sources import tables
from tests.builders import stored_df, stored_row, t


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_team_clusters_match_union_find(spark, request, which):
    teams = tables.teams(spark, request.getfixturevalue(which))
    rows = teams.collect()
    uf = UnionFind()
    for r in rows:
        uf.find(("t", r["name"]))
        for n in r["repositories"]["nodes"] or []:
            if n is not None and n["nameWithOwner"] is not None:
                uf.union(("t", r["name"]), ("r", n["nameWithOwner"]))
    groups = {}
    for node in list(uf.parent):
        groups.setdefault(uf.find(node), []).append(node)
    want = {}
    for members in groups.values():
        names = sorted(n for k, n in members if k == "t")
        repos = {n for k, n in members if k == "r"}
        for name in names:
            want[name] = (names[0], len(names), len(repos))
    got = {r["name"]: tuple(r)[1:] for r in graphs.team_repository_clusters(teams).collect()}
    assert got == want


def test_contributor_components_match_union_find(spark, sf0001):
    prs = tables.pull_requests(spark, sf0001)
    rows = prs.select("author", "repository").collect()
    uf = UnionFind()
    for r in rows:
        repo = r["repository"]["nameWithOwner"] if r["repository"] else None
        if repo is None:
            continue
        uf.find(("r", repo))
        a = r["author"]
        if a is not None and a["typename"] is not None and a["typename"] != "Bot" and a["login"] is not None:
            uf.union(("a", a["login"]), ("r", repo))
    groups = {}
    for node in list(uf.parent):
        groups.setdefault(uf.find(node), []).append(node)
    want = {}
    for members in groups.values():
        repos = sorted(n for k, n in members if k == "r")
        authors = [n for k, n in members if k == "a"]
        for repo in repos:
            want[repo] = (repos[0], len(repos), len(authors))
    got = {r["repositoryNameWithOwner"]: tuple(r)[1:] for r in graphs.contributor_repository_components(prs).collect()}
    assert got == want


def test_chain_graph_needs_many_rounds(spark):
    # A path of teams linked pairwise by repositories, made up for the test.
    n = 12
    rows = [(f"team{i:02d}", ([(f"repo{i}",), (f"repo{i + 1}",)],)) for i in range(n)] + [("lonely", ([],))]
    teams = spark.createDataFrame(rows, "name string, repositories struct<nodes: array<struct<nameWithOwner: string>>>")
    got = {r["name"]: tuple(r)[1:] for r in graphs.team_repository_clusters(teams).collect()}
    assert got["team11"] == ("team00", n, n + 1)
    assert got["lonely"] == ("lonely", 1, 0)


def test_linear_forecast_recovers_a_line(spark):
    start = dt.date(2024, 1, 1)
    rows = [("x", start + dt.timedelta(days=i), 5.0 + 0.5 * i) for i in range(60)]
    rows += [("y", start + dt.timedelta(days=i), 3.0) for i in range(10)]
    series = spark.createDataFrame(rows, "k string, date date, v double")
    out = {(r["k"], r["horizon_week"]): r["forecast"] for r in
           models.linear_forecast(series, ["k"], "v", fit_days=30, horizon_weeks=2).collect()}
    assert out[("x", 1)] == pytest.approx(5.0 + 0.5 * 66)
    assert out[("x", 2)] == pytest.approx(5.0 + 0.5 * 73)
    assert out[("y", 2)] == pytest.approx(3.0)


def test_bot_classifier_separates_held_out_logins(spark, sf001):
    prs = tables.pull_requests(spark, sf001)
    held_out = F.crc32(F.col("login").cast("binary")) % 2 == 0
    rows = models.bot_author_classifier(prs, held_out=held_out).where(held_out & F.col("typename").isin("Bot", "User")).collect()
    bots = [r["bot_probability"] for r in rows if r["typename"] == "Bot"]
    users = [r["bot_probability"] for r in rows if r["typename"] == "User"]
    assert bots and users
    # Unseen bots rank above unseen users nearly always, which no constant answer achieves.
    ranked = sum((b > u) + (b == u) / 2 for b in bots for u in users) / (len(bots) * len(users))
    assert ranked > 0.9
    assert all(0.0 <= r["bot_probability"] <= 1.0 for r in rows)


def test_bot_classifier_reads_the_pull_requests_once_for_all_its_steps(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = []
    for i in range(48):
        row = stored_row(f"p{i}", t(2024, 5, 1 + i % 20), repo=None if i == 1 else f"orbitfox/r{i % 24}")
        rows.append((*row[:2], (f"bot{i % 12}", "Bot") if i % 4 == 0 else (f"dev{i % 12}", "User"), *row[3:]))
    prs = stored_df(spark, rows)
    found = models.bot_author_classifier(prs.mapInArrow(counted, prs.schema)).collect()
    assert len(found) == 12
    assert read.value <= 2 * len(rows)  # once for the behaviour, once for the number of repositories
    spread = {r["login"]: r["repo_spread"] for r in models.login_behaviour(prs).collect()}
    assert spread["dev1"] == 0.5 and spread["bot0"] == 0.5


def test_regression_beats_the_training_mean(spark, sf001):
    prs = tables.pull_requests(spark, sf001)
    out = models.lead_time_regression(prs)
    rows = out.collect()
    assert len(rows) > 0
    import math

    train_rows = models.regression_rows(prs)
    cut = sorted(r["mergedAt"] for r in train_rows.select("mergedAt").collect())
    cut_at = cut[int(len(cut) * 0.8)]
    mean_log = train_rows.where(F.col("mergedAt") < F.lit(cut_at)).agg(F.avg("label")).first()[0]

    def err(pred_hours, actual):
        return (math.log1p(max(pred_hours, 0.0)) - math.log1p(max(actual, 0.0))) ** 2

    model_err = sum(err(r["predicted_lead_hours"], r["lead_hours"]) for r in rows) / len(rows)
    base_err = sum(err(math.expm1(mean_log), r["lead_hours"]) for r in rows) / len(rows)
    assert model_err < base_err


def test_forecasts_start_from_one_day_and_count_days_without_releases(spark):
    # One team stopped releasing two months before the last merge.
    last = dt.date(2024, 6, 30)
    rows = [stored_row(f"a{i}", t(2024, 4, 1 + i), title="Release 1", repo="orbitfox/a") for i in range(20)]
    rows += [stored_row("end", t(2024, 6, 30), repo="orbitfox/b")]
    bridge = spark.createDataFrame([("A", "orbitfox/a"), ("B", "orbitfox/b")], "teamName string, repositoryNameWithOwner string")
    out = models.lead_time_forecast(stored_df(spark, rows), bridge, fit_days=30, horizon_weeks=2).collect()
    found = {(r["teamName"], r["metric"], r["horizon_week"]): r for r in out}
    assert {r["forecast_date"] for r in out} == {last + dt.timedelta(days=7), last + dt.timedelta(days=14)}
    assert found["A", "release_count_28d", 1]["forecast"] == 0.0
    assert ("A", "median_lead_hours_28d", 1) not in found and ("B", "median_lead_hours_28d", 1) in found


def test_long_chains_fold_up(spark, monkeypatch):
    monkeypatch.setattr(graph, "SAFETY_ROUNDS", 12)
    order = np.random.RandomState(3).permutation(1500).tolist()
    # Three chains, and a node on its own that has no label.
    edges = [(order[i], order[i + 1]) for i in range(1498) if i % 500 != 499]
    labels = [(node, None if i % 2 else node) for i, node in enumerate(order)]
    got = dict(map(tuple, graph.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint"), spark.createDataFrame(labels, "node bigint, label bigint")).collect()))
    want = {}
    for chain in (range(0, 500), range(500, 1000), range(1000, 1499), range(1499, 1500)):
        want |= dict.fromkeys((order[i] for i in chain), min((order[i] for i in chain if i % 2 == 0), default=None))
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reviewer_ranks_solve_their_equations(spark, request, which):
    folder = request.getfixturevalue(which)
    known = lambda p: p is not None and p["login"] is not None and p["typename"] not in (None, "Bot")
    rows, given = {}, {}
    people = set()
    for r in tables.pull_requests(spark, folder).select("id", "author", "mergedAt").collect():
        if known(r["author"]):
            people.add(r["author"]["login"])
            rows.setdefault(r["id"], []).append((r["author"]["login"], r["mergedAt"]))
    for r in tables.read_table(spark, folder, "pr_reviews").collect():
        if known(r["reviewer"]) and r["submittedAt"] is not None:
            by = r["reviewer"]["login"]
            for author, merged in rows.get(r["pullRequestId"], []):
                if author != by and r["submittedAt"] <= merged:
                    given.setdefault((author, by), set()).add(r["pullRequestId"])
    people = sorted(people | {by for _, by in given})
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    weights = np.zeros((n, n))
    for (author, by), ids in given.items():
        weights[at[author], at[by]] = len(ids)
    sums = weights.sum(axis=1, keepdims=True)
    share = np.where(sums > 0, weights / np.maximum(sums, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15 / n))
    got = {r["login"]: r for r in graph_jobs.reviewer_bottlenecks(spark, folder).collect()}
    assert sorted(got) == people and given
    for p, score in zip(people, want):
        ids = [x for (_, by), x in given.items() if by == p]
        assert abs(got[p]["score"] - score) < 1e-9
        assert (got[p]["authors"], got[p]["reviewed_prs"]) == (len(ids), len(set().union(*ids)))
