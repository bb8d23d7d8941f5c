"""Entry points that keep a table, resume after a stop, and promise an order."""

from __future__ import annotations

import os
import tempfile

import pytest

from cadence.jobs import ingest, marts, operators
from cadence.sources import tables
from tests.conftest import as_bag


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_import_requests_resume_through_the_entry_point(spark, sf0001):
    work = fresh()
    ingest.apply_import_runs(spark, sf0001, batch_size=10, work=work, stop_after=1)
    resumed = ingest.apply_import_runs(spark, sf0001, work=work)
    assert as_bag(resumed.collect()) == as_bag(ingest.apply_import_runs(spark, sf0001).collect())
    finished = [r[0] for r in spark.read.parquet(f"{work}/state/finished").collect()]
    ingest.apply_import_runs(spark, sf0001, work=work)
    assert [r[0] for r in spark.read.parquet(f"{work}/state/finished").collect()] == finished


def test_a_kept_table_gets_the_same_rows_and_few_files(spark, sf0001):
    table = f"{fresh()}/pull_requests"
    want = as_bag(ingest.import_pull_requests(spark, sf0001).collect())
    for _ in range(2):
        assert as_bag(ingest.import_pull_requests(spark, sf0001, table=table).collect()) == want
    months = [d for d in os.listdir(table) if d.startswith("merge_month=")]
    assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{table}/{m}")) == 1 for m in months)


def test_union_keeps_every_row_of_both_sides(spark, sf0001):
    stored = tables.pull_requests(spark, sf0001).select("id")
    fetched = ingest.normalize_pull_requests(spark, sf0001).select("id")
    got = operators.union_all(spark, sf0001)
    assert as_bag(got.select("id").collect()) == as_bag(stored.collect() + fetched.collect())


@pytest.mark.parametrize("series", [marts.process_time_history, marts.deploy_count, marts.process_time_history_by_team_name,
                                    marts.deploy_count_by_team_name, operators.sort_by_date])
def test_series_come_newest_date_first(spark, sf0001, series):
    dates = [r["date"] for r in series(spark, sf0001).select("date").collect()]
    assert dates and dates == sorted(dates, reverse=True)
