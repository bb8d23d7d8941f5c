"""Replaying import requests: one rewrite per batch equals one load per request, and restarts resume."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.plans import runs
from cadence.schemas import IMPORT_RUNS_SCHEMA
from cadence.sources import pages as P
from cadence.sources import store
from tests.builders import body, node, pages_df, stored_df, stored_row, t


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def case(spark):
    stored = stored_df(spark, [stored_row("s1", t(2024, 3, 2)), stored_row("s2", t(2024, 3, 20)),
                               stored_row("s3", t(2024, 5, 1)), stored_row("s3", t(2024, 5, 1)),
                               stored_row("s4", None)])
    pages = pages_df(spark, [
        (1, 1, 11, 1, t(2024, 4, 1), body([node("a", t(2024, 3, 3), reviews=1), node("b", t(2024, 3, 25))])),
        (2, 2, 12, 1, t(2024, 4, 2), body([node("a", t(2024, 3, 3), reviews=2)])),
        (3, 3, 13, 1, t(2024, 4, 3), body([node("c", t(2024, 3, 21, 12)), node("d", t(2024, 6, 1))])),
        (4, 4, 14, 1, t(2024, 4, 4), body([node("e", t(2024, 3, 10))])),
        (5, 6, 15, 1, t(2024, 4, 5), body([node("f", t(2024, 3, 5))])),
        (6, 7, 16, 1, t(2024, 4, 6), body([node("g", t(2024, 3, 2, 9))])),
    ])
    requests = spark.createDataFrame([
        (1, t(2024, 4, 1), "2024-03-01", "2024-03-31T23:59:59Z", "0"),
        (2, t(2024, 4, 2), "2024-03-03T09:00:00+09:00", "2024-03-04", None),
        (3, t(2024, 4, 3), "2024-03-21", "2024-03-22", "1"),
        (4, t(2024, 4, 4), "2024-02-30", "2024-03-31", None),
        (5, t(2024, 4, 5), "2024-03-31", "2024-03-01", "true"),
        (6, t(2024, 3, 6, 15), "", None, " 1"),
        (7, t(2024, 3, 3, 1), None, None, "1"),
    ], IMPORT_RUNS_SCHEMA)
    return stored, pages, requests


def one_by_one(spark, stored, pages, requests):
    """Each accepted request as its own range load, in order."""
    live, staging = f"{fresh()}/live", f"{fresh()}/staging"
    store.write_stored(stored, live)
    parsed = runs.parse_runs(requests).orderBy("run_id").collect()
    for r in parsed:
        if r["reason"] is not None or r["start"] > r["end"]:
            continue
        batch = P.fetched_pull_requests(pages.where(F.col("run_id") == r["run_id"]), "orbitfox", r["start"], r["end"])
        store.replace_range(spark, live if r["target"] == runs.LIVE else staging, batch, r["start"], r["end"])
    return live, staging


def bag(df):
    return sorted((r["id"], r["mergedAt"], r["reviews"]["totalCount"]) for r in df.collect())


def test_parse_runs(spark, case):
    _, _, requests = case
    parsed = {r["run_id"]: r for r in runs.parse_runs(requests).collect()}
    assert parsed[4]["reason"] == "unparseable start_date"
    assert str(parsed[2]["start"]) == "2024-03-03 00:00:00"
    assert parsed[3]["target"] == runs.STAGING and parsed[6]["target"] == runs.LIVE and parsed[7]["target"] == runs.STAGING
    assert str(parsed[6]["start"]) == "2024-03-05 00:00:00" and str(parsed[6]["end"]) == "2024-03-06 00:00:00"


@pytest.mark.parametrize("batch_size", [None, 1, 3])
def test_batches_equal_one_load_per_request(spark, case, batch_size):
    stored, pages, requests = case
    want_live, want_staging = one_by_one(spark, stored, pages, requests)
    live, staging, state = f"{fresh()}/live", f"{fresh()}/staging", fresh()
    store.write_stored(stored, live)
    got = runs.replay_import_runs(spark, requests, pages, live, staging, state, batch_size=batch_size)
    assert bag(got) == bag(store.read_stored(spark, want_live))
    assert bag(store.read_stored(spark, staging)) == bag(store.read_stored(spark, want_staging))
    rejected = [tuple(r) for r in spark.read.parquet(f"{state}/rejected").collect()]
    assert rejected == [(4, "unparseable start_date")]


def test_stop_and_restart_gives_the_same_tables(spark, case):
    stored, pages, requests = case
    live, staging, state = f"{fresh()}/live", f"{fresh()}/staging", fresh()
    store.write_stored(stored, live)
    runs.replay_import_runs(spark, requests, pages, live, staging, state, batch_size=2, stop_after=2)
    resumed = runs.replay_import_runs(spark, requests, pages, live, staging, state, batch_size=2)
    ref_live, ref_staging, ref_state = f"{fresh()}/live", f"{fresh()}/staging", fresh()
    store.write_stored(stored, ref_live)
    ref = runs.replay_import_runs(spark, requests, pages, ref_live, ref_staging, ref_state)
    assert bag(resumed) == bag(ref)
    assert bag(store.read_stored(spark, staging)) == bag(store.read_stored(spark, ref_staging))
    again = runs.replay_import_runs(spark, requests, pages, live, staging, state, batch_size=2)
    assert bag(again) == bag(ref)
