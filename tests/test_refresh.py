"""Metric tables after a load equal those built afresh, and only affected dates are written."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cadence.jobs import marts as mart_jobs
from cadence.jobs.metrics import refresh_metric_tables
from cadence.plans import marts, refresh
from cadence.sources import layers, store
from tests.builders import stored_df, stored_row, t
from tests.conftest import as_bag

AS_OF = dt.date(2024, 6, 30)


def rebuilt(prs, bridge, as_of) -> dict:
    return {
        "process_time_history": marts.process_time_history(prs), "process_time_by_team_name": marts.process_time_by_team_name(prs, bridge),
        "process_time_history_by_team_name": marts.process_time_history_by_team_name(prs, bridge),
        "deploy_count": marts.deploy_count(prs, as_of), "deploy_count_by_team_name": marts.deploy_count_by_team_name(prs, bridge, as_of),
    }


def same_as_rebuilt(spark, path, prs, bridge, as_of) -> None:
    for name, fresh in rebuilt(prs, bridge, as_of).items():
        stored = layers.read(spark, f"{path}/{name}")
        assert stored.columns == fresh.columns
        assert as_bag(stored.collect()) == as_bag(fresh.collect()), name


@pytest.mark.parametrize("start, end, new, as_of", [
    (t(2024, 5, 1), t(2024, 5, 31), [t(2024, 5, 3), t(2024, 5, 3), t(2024, 5, 30)], AS_OF),
    # The last merges go: dates before the range disappear.
    (t(2024, 5, 20), t(2024, 6, 30), [], AS_OF),
    # Later merges come: the series goes on through days without merges, with a later end for releases.
    (t(2024, 8, 1), t(2024, 8, 31), [t(2024, 8, 20)], dt.date(2024, 9, 1)),
    # An old range, and an earlier end for releases.
    (t(2024, 1, 1), t(2024, 1, 31), [t(2024, 1, 5)], dt.date(2024, 6, 1)),
    (t(2023, 1, 1), t(2025, 1, 1), [], AS_OF),
    # A reversed range changes nothing.
    (t(2024, 6, 2), t(2024, 6, 1), [], AS_OF),
])
def test_refreshed_tables_equal_rebuilt_ones(spark, tmp_path, start, end, new, as_of):
    merged = [t(2024, 1, 9), t(2024, 3, 1), t(2024, 5, 2), t(2024, 5, 2), t(2024, 5, 25), t(2024, 6, 3), None]
    row = lambda i, at, kind: stored_row(f"{kind}{i}", at, repo=f"orbitfox/{'app' if i % 2 else 'web'}", title="Release 1" if i % 3 == 0 else "Fix")
    before = [row(i, at, "old") for i, at in enumerate(merged)]
    bridge = spark.createDataFrame([("A", "orbitfox/app"), ("B", "orbitfox/app"), ("B", "orbitfox/none")], "teamName string, repositoryNameWithOwner string")
    refresh.store_metrics(spark, stored_df(spark, before), bridge, AS_OF, str(tmp_path))
    kept = [r for r in before if r[5] is None or not start <= r[5] <= end]
    after = stored_df(spark, kept + [row(i, at, "new") for i, at in enumerate(new)])
    written = refresh.refresh_metrics(spark, after, bridge, start, end, as_of, str(tmp_path))
    assert bool(written) == (start <= end)
    same_as_rebuilt(spark, str(tmp_path), after if written else stored_df(spark, before), bridge, as_of)


def test_no_series_is_sorted_to_be_stored(spark, tmp_path, monkeypatch):
    plans = []
    replace = layers.replace

    def watched(session, path, rows, *bounds):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(session, path, rows, *bounds)

    monkeypatch.setattr(layers, "replace", watched)
    prs = stored_df(spark, [stored_row("a", t(2024, 5, 2), repo="orbitfox/app", title="Release 1")])
    bridge = spark.createDataFrame([("A", "orbitfox/app")], "teamName string, repositoryNameWithOwner string")
    refresh.store_metrics(spark, prs, bridge, AS_OF, str(tmp_path))
    refresh.refresh_metrics(spark, prs, bridge, t(2024, 5, 1), t(2024, 5, 3), AS_OF, str(tmp_path))
    assert len(plans) == 10
    assert not [plan for plan in plans if "Sort [" in plan]


def files(path) -> dict:
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_a_load_writes_only_affected_dates(spark, sf0001, tmp_path):
    work = str(tmp_path / "work")
    start, end = "2024-12-01T00:00:00Z", "2025-01-01T00:00:00Z"
    first = refresh_metric_tables(spark, sf0001, start, end, work=work).collect()
    prs, bridge = store.read_stored(spark, f"{work}/pull_requests"), mart_jobs.bridge(spark, sf0001)
    same_as_rebuilt(spark, work, prs, bridge, dt.date(2025, 1, 1))

    before = files(f"{work}/process_time_history")
    again = refresh_metric_tables(spark, sf0001, start, end, work=work).collect()
    assert again == first
    after = files(f"{work}/process_time_history")
    assert before.items() <= after.items()
    added = [path for path in after.keys() - before.keys() if "/rows-" in path]
    assert spark.read.parquet(*added).where("date < '2024-12-01'").count() == 0


def test_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MERGE_AFTER", 4)
    path, row = str(tmp_path / "t"), lambda *days: spark.createDataFrame([(None if d is None else dt.date(2024, 1, d), n) for d, n in days], "day date, n int")
    current = lambda: sorted(((r["day"] and r["day"].day, r["n"]) for r in layers.read(spark, path).collect()), key=repr)
    assert not layers.exists(spark, path)
    layers.replace(spark, path, row((1, 0), (2, 0), (3, 0), (None, 0)), "day")
    layers.replace(spark, path, row((2, 1), (2, 1)), "day", dt.date(2024, 1, 2), dt.date(2024, 1, 2))
    assert current() == [(1, 0), (2, 1), (2, 1), (3, 0), (None, 0)]
    # Rows without a record, as a stopped job leaves them, do not count.
    row((1, 9)).write.parquet(f"{path}/rows-unfinished")
    for n in range(2, layers.MERGE_AFTER + 4):
        layers.replace(spark, path, row((3, n)), "day", dt.date(2024, 1, 3))
    assert current() == [(1, 0), (2, 1), (2, 1), (3, n), (None, 0)]
    layers.replace(spark, path, row(), "day")
    assert current() == []
