"""Loads that are repeated on tables kept between calls."""

from __future__ import annotations

import datetime as dt
import json

from cadence.jobs import ingest as jobs
from cadence.jobs.marts import bridge
from cadence.plans import marts
from cadence.schemas import TEAM_PAGES_SCHEMA, TEAM_SCHEMA
from cadence.sources import layers, store, tables
from tests.builders import t
from tests.conftest import as_bag


def test_daily_refresh_on_kept_tables(spark, sf0001, tmp_path):
    work = str(tmp_path)
    current = lambda: (store.read_stored(spark, f"{work}/pull_requests"), spark.read.parquet(f"{work}/teams_repositories_relation"))
    for day in (dt.date(2024, 12, 30), dt.date(2024, 12, 31)):
        counts = {r["table"]: r["rows"] for r in jobs.daily_refresh(spark, sf0001, day, work).collect()}
    prs, teams = current()
    assert counts["pull_requests"] == prs.count() and counts["teams_repositories_relation"] == teams.count()
    for name, fresh in {"process_time_history": marts.process_time_history(prs), "process_time_by_team_name": marts.process_time_by_team_name(prs, teams),
                        "deploy_count": marts.deploy_count(prs, "2025-01-01")}.items():
        rows = layers.read(spark, f"{work}/{name}").collect()
        assert counts[name] == len(rows) and as_bag(rows) == as_bag(fresh.collect())

    # Teams that own other repositories now get their tables built anew.
    bridge(spark, sf0001).limit(1).write.mode("overwrite").parquet(f"{work}/teams_repositories_relation")
    jobs.daily_refresh(spark, sf0001, dt.date(2024, 12, 31), work)
    assert as_bag(layers.read(spark, f"{work}/process_time_by_team_name").collect()) == as_bag(marts.process_time_by_team_name(*current()).collect())


def test_promotion_and_teams_on_kept_tables(spark, sf0001, tmp_path):
    live, teams = f"{tmp_path}/pull_requests", f"{tmp_path}/teams"
    want = as_bag(jobs.import_pull_requests(spark, sf0001).collect())
    for _ in range(2):
        assert as_bag(jobs.reindex_and_promote(spark, sf0001, table=live).collect()) == want
        assert as_bag(jobs.import_teams(spark, sf0001, teams).collect()) == as_bag(jobs.import_teams(spark, sf0001).collect())
    assert as_bag(store.read_stored(spark, live).collect()) == want


def test_new_fields_in_a_kept_table(spark, sf0001, tmp_path):
    live = f"{tmp_path}/pull_requests"
    stored = tables.pull_requests(spark, sf0001).count()
    added = [jobs.append_with_schema_evolution(spark, sf0001, table=live).count() for _ in range(2)]
    assert added[1] - added[0] == added[0] - stored > 0


def test_scheduled_team_import(spark, tmp_path):
    def page(fetch, names, more=False):
        nodes = [{"name": name, "repositories": {"nodes": [{"nameWithOwner": f"o/{name}"}]}} for name in names]
        return fetch, fetch, 1, t(2024, 1, fetch), json.dumps({"organization": {"teams": {"nodes": nodes, "pageInfo": {"endCursor": "c", "hasNextPage": more}}}})

    folder, table, record = (f"{tmp_path}/{name}" for name in ("given", "teams", "record"))
    spark.createDataFrame([("old", ([("o/old",)],))], TEAM_SCHEMA).write.parquet(f"{folder}/teams.parquet")
    spark.createDataFrame([page(2, ["a", "b"]), page(3, ["c"]), page(4, ["d"], more=True), page(5, [])], TEAM_PAGES_SCHEMA).write.parquet(
        f"{folder}/team_pages.parquet")

    def names(day):
        rows = jobs.scheduled_team_import(spark, folder, table, record, f"2024-01-{day:02}T00:00:00Z").collect()
        return sorted(r["name"] for r in rows)

    # Day 4 is incomplete, and the listing of day 5 has no teams.
    assert [names(day) for day in (1, 3, 3, 4, 5, 3, 6, 6, 4)] == [["old"], ["a", "b"], ["a", "b"], ["c"], ["c"], ["c"], [], [], []]
    assert sorted(r[0] for r in spark.read.parquet(record).collect()) == [2, 3, 5]


def test_scheduled_team_import_of_stored_pages(spark, sf0001):
    assert as_bag(jobs.scheduled_team_import(spark, sf0001).collect()) == as_bag(jobs.import_teams(spark, sf0001).collect())
