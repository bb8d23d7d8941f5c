"""Range loads, upserts, schema evolution, NDJSON and team snapshots on tables the tests write."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.jobs import ingest as jobs
from cadence.plans import ingest
from cadence.schemas import PULL_REQUEST_SCHEMA, TEAM_PAGES_SCHEMA
from cadence.sources import ndjson, store
from cadence.sources import pages as P
from tests.builders import body, node, pages_df, stored_df, stored_row, t


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


START, END = "2024-03-01T00:00:00Z", "2024-03-31T23:59:59Z"


def rows_of(df):
    return sorted((r["id"], r["mergedAt"], r["reviews"]["totalCount"] if r["reviews"] else None) for r in df.collect())


@pytest.fixture()
def setup(spark):
    path = f"{fresh_dir()}/pull_requests"
    stored = [
        stored_row("at-start", t(2024, 3, 1)),
        stored_row("at-end", t(2024, 3, 31, 23, 59, 59)),
        stored_row("before", t(2024, 2, 29, 23, 59, 59)),
        stored_row("after", t(2024, 4, 1)),
        stored_row("dup", t(2023, 5, 5)),
        stored_row("dup", t(2023, 5, 5)),
        stored_row("no-merge", None),
    ]
    store.write_stored(stored_df(spark, stored), path)
    pages = pages_df(spark, [
        (1, 10, 100, 1, t(2024, 4, 2), body([node("new", t(2024, 3, 15), reviews=1),
                                            node("at-start", t(2024, 3, 1), reviews=5)])),
        (2, 10, 101, 1, t(2024, 4, 3), body([node("new", t(2024, 3, 15), reviews=2)], wrap=True)),
        (3, 10, 102, 1, t(2024, 4, 3), body([node("other-org", t(2024, 3, 10), repo="orbitfox-sandbox/x"),
                                            node("unmerged", None),
                                            node("no-author", t(2024, 3, 11), author=None, commits=False)])),
        # A truncated body, made up for the test.
        (4, 10, 103, 1, t(2024, 4, 4), '{"search": {"nodes": [ {"id": '),
    ])
    return path, pages


def test_range_load_replaces_both_ends_and_keeps_the_rest(spark, setup):
    path, pages = setup
    out = jobs.load_range(spark, pages, path, START, END)
    got = rows_of(out)
    assert ("before", t(2024, 2, 29, 23, 59, 59).replace(tzinfo=None), 0) in got
    assert ("after", dt.datetime(2024, 4, 1), 0) in got
    assert ("at-end", dt.datetime(2024, 3, 31, 23, 59, 59), 0) not in got
    assert ("at-start", dt.datetime(2024, 3, 1), 5) in got
    assert [g for g in got if g[0] == "new"] == [("new", dt.datetime(2024, 3, 15), 2)]
    assert [g[0] for g in got].count("dup") == 2
    assert ("no-merge", None, 0) in got
    ids = {g[0] for g in got}
    assert "other-org" not in ids and "unmerged" not in ids
    row = out.where("id = 'no-author'").first()
    assert row["author"] is None and row["firstCommittedAt"] is None


def test_reloading_the_same_range_changes_nothing(spark, setup):
    path, pages = setup
    first = rows_of(jobs.load_range(spark, pages, path, START, END))
    second = rows_of(jobs.load_range(spark, pages, path, START, END))
    assert first == second


def test_empty_batch_over_a_whole_month_empties_it(spark, setup):
    path, _ = setup
    empty = spark.createDataFrame([], PULL_REQUEST_SCHEMA)
    out = store.replace_range(spark, path, empty, "2024-03-01T00:00:00Z", "2024-03-31T23:59:59Z")
    assert out.where(F.month("mergedAt") == 3).where(F.year("mergedAt") == 2024).count() == 0
    assert out.count() == 5


def test_reversed_range_changes_nothing(spark, setup):
    path, pages = setup
    before = rows_of(store.read_stored(spark, path))
    after = rows_of(jobs.load_range(spark, pages, path, END, START))
    assert before == after


def test_first_load_creates_the_table(spark, setup):
    _, pages = setup
    path = f"{fresh_dir()}/created"
    out = jobs.load_range(spark, pages, path, START, END)
    assert sorted(r["id"] for r in out.collect()) == ["at-start", "new", "no-author"]


def test_staging_then_promotion(spark, setup):
    live, pages = setup
    staging = f"{fresh_dir()}/reindex"
    before = rows_of(store.read_stored(spark, live))
    jobs.load_range(spark, pages, staging, START, END)
    assert rows_of(store.read_stored(spark, live)) == before
    promoted = rows_of(jobs.promote(spark, staging, live, START, END))
    direct_path = f"{fresh_dir()}/direct"
    store.write_stored(stored_df(spark, [stored_row("at-start", t(2024, 3, 1)),
                                         stored_row("at-end", t(2024, 3, 31, 23, 59, 59)),
                                         stored_row("before", t(2024, 2, 29, 23, 59, 59)),
                                         stored_row("after", t(2024, 4, 1)),
                                         stored_row("dup", t(2023, 5, 5)), stored_row("dup", t(2023, 5, 5)),
                                         stored_row("no-merge", None)]), direct_path)
    assert promoted == rows_of(jobs.load_range(spark, pages, direct_path, START, END))


def test_upsert_replaces_every_copy_and_is_idempotent(spark, setup):
    path, pages = setup
    store.write_stored(stored_df(spark, [stored_row("new", t(2022, 1, 1), reviews=9)]), path, mode="append")
    fetched = P.fetched_pull_requests(pages, "orbitfox")
    once = rows_of(store.upsert_by_id(spark, path, fetched))
    assert [g for g in once if g[0] == "new"] == [("new", dt.datetime(2024, 3, 15), 2)]
    assert [g[0] for g in once].count("dup") == 2
    twice = rows_of(store.upsert_by_id(spark, path, fetched))
    assert once == twice


def test_schema_evolution_adds_fields_and_rejects_type_changes(spark, setup):
    path, _ = setup
    new_pages = pages_df(spark, [(9, 1, 1, 1, t(2024, 5, 1), body([node("draft", t(2024, 4, 20), isDraft=True)]))])
    extended = jobs.newly_fetched_with_new_fields(new_pages)
    out = store.append_evolving(spark, path, extended)
    assert "isDraft" in out.columns
    assert out.where("id = 'draft'").first()["isDraft"] is True
    assert out.where("id = 'before'").first()["isDraft"] is None
    bad = extended.withColumn("additions", F.col("additions").cast("string"))
    with pytest.raises(ValueError):
        store.append_evolving(spark, path, bad)
    assert out.count() == store.read_stored(spark, path, merge_schema=True).count()


def test_ndjson_round_trip_and_failfast(spark):
    rows = [stored_row("a", t(2024, 1, 1, 1, 2, 3)), stored_row("b", None)]
    df = stored_df(spark, rows).withColumn("title", F.lit("日本語 ✓ " + "x" * 5000)).withColumn(
        "labelNames", F.array().cast("array<string>")).withColumn(
        "author", F.when(F.col("id") == "b", F.lit(None)).otherwise(F.col("author")))
    out = f"{fresh_dir()}/ndjson"
    ndjson.export_ndjson(df, out)
    back = ndjson.read_ndjson(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    target = f"{fresh_dir()}/target"
    loaded = ndjson.load_ndjson_append(spark, out, target)
    assert loaded.count() == 2
    loaded = ndjson.load_ndjson_append(spark, out, target)
    assert loaded.count() == 4
    empty = f"{fresh_dir()}/empty"
    import os

    os.makedirs(empty)
    assert ndjson.load_ndjson_append(spark, empty, target).count() == 4
    broken = f"{fresh_dir()}/broken"
    os.makedirs(broken)
    # An unparsable line, made up for the test.
    with open(f"{broken}/part-0.json", "w") as fh:
        fh.write(json.dumps({"id": "x"}) + "\n{not json\n")
    with pytest.raises(Exception):
        ndjson.load_ndjson_append(spark, broken, target)
    assert spark.read.parquet(target).count() == 4


def test_team_listing_skips_incomplete_fetches(spark):
    def team_page(page_id, fetch_id, page_no, has_next, teams, when):
        text = json.dumps({"organization": {"teams": {"nodes": [
            {"name": n, "repositories": {"nodes": [{"nameWithOwner": r} for r in repos]}} for n, repos in teams],
            "pageInfo": {"hasNextPage": has_next}}}})
        return (page_id, fetch_id, page_no, when, text)

    rows = [
        team_page(1, 1, 1, True, [("a", ["r1"])], t(2024, 1, 1)),
        team_page(2, 1, 2, False, [("b", [])], t(2024, 1, 1)),
        team_page(3, 2, 1, True, [("a", ["r1", "r2"])], t(2024, 2, 1)),
        # An error response, made up for the test.
        (4, 2, 2, t(2024, 2, 1), '{"data": null, "errors": [{"message": "timeout"}]}'),
    ]
    listing = ingest.latest_complete_team_listing(spark.createDataFrame(rows, TEAM_PAGES_SCHEMA))
    got = sorted((r["name"], [x["nameWithOwner"] for x in r["repositories"]["nodes"]]) for r in listing.collect())
    assert got == [("a", ["r1"]), ("b", [])]
    empty = ingest.latest_complete_team_listing(spark.createDataFrame(rows[2:], TEAM_PAGES_SCHEMA))
    path = f"{fresh_dir()}/teams"
    written = jobs.refresh_teams(spark, spark.createDataFrame(rows[2:], TEAM_PAGES_SCHEMA), path)
    assert empty.count() == 0 and written.count() == 0
    assert written.columns == ["name", "repositories"]


def test_missing_days_load_as_one_load_per_day(spark):
    folder = fresh_dir()
    # "moved" was merged on two days; the midnights belong to the days on both sides.
    stored_df(spark, [stored_row("old", t(2024, 3, 1, 5)), stored_row("edge", t(2024, 3, 4)), stored_row("later", t(2024, 3, 5, 1)),
                      stored_row("none", None), stored_row("twice", t(2024, 2, 1)), stored_row("twice", t(2024, 2, 1))]
              ).write.parquet(f"{folder}/pull_requests.parquet")
    pages = pages_df(spark, [
        (1, 1, 1, 1, t(2024, 4, 1), body([node("moved", t(2024, 3, 1, 9)), node("mid", t(2024, 3, 2)), node("c", t(2024, 3, 3, 4))])),
        (2, 1, 2, 1, t(2024, 4, 2), body([node("moved", t(2024, 3, 3)), node("last", t(2024, 3, 4)), node("out", t(2024, 3, 4, 2))])),
    ])
    pages.write.parquet(f"{folder}/pr_pages.parquet")
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]

    reference = f"{fresh_dir()}/table"
    store.write_stored(spark.read.parquet(f"{folder}/pull_requests.parquet"), reference)
    for day in days:
        jobs.load_range(spark, pages, reference, day, day + dt.timedelta(days=1))
    want = rows_of(store.read_stored(spark, reference))

    once = jobs.scheduled_daily_import(spark, folder, "2024-03-01", "2024-03-04")
    assert rows_of(once) == want
    kept = {"table": f"{fresh_dir()}/table", "record": f"{fresh_dir()}/days"}
    for as_of in ("2024-03-01", "2024-03-02", "2024-03-04", "2024-03-04"):
        out = jobs.scheduled_daily_import(spark, folder, "2024-03-01", as_of, **kept)
    assert rows_of(out) == want
    assert sorted(r["day"] for r in spark.read.parquet(kept["record"]).collect()) == days


def test_ownership_periods(spark):
    def page(page_id, fetch, no, more, teams):
        nodes = [{"name": name, "repositories": {"nodes": [{"nameWithOwner": r} for r in repos]}} for name, repos in teams]
        text = json.dumps({"organization": {"teams": {"nodes": nodes, "pageInfo": {"endCursor": "c", "hasNextPage": more}}}})
        return page_id, fetch, no, t(2024, 1, fetch, no), text

    pages = spark.createDataFrame([
        page(1, 1, 1, True, [("a", ["o/x", "o/x", None])]), page(2, 1, 2, False, [("b", ["o/y"])]),
        page(3, 2, 1, True, [("a", [])]),  # its second page is missing
        page(4, 3, 1, False, [("a", ["o/x"])]), page(5, 4, 1, False, [("b", ["o/y"])]), page(6, 5, 1, False, [("a", ["o/x"]), ("b", ["o/y"])]),
    ], TEAM_PAGES_SCHEMA)
    at = lambda fetch: dt.datetime(2024, 1, fetch, 1)
    got = sorted((tuple(r) for r in ingest.repository_ownership_history(pages).collect()), key=lambda r: (r[0], r[2]))
    assert got == [("a", "o/x", 1, at(1), at(4)), ("a", "o/x", 5, at(5), None), ("b", "o/y", 1, at(1), at(3)), ("b", "o/y", 4, at(4), None)]
