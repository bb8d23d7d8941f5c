"""Streaming jobs end where the batch definitions end, whatever the batches and restarts."""

from __future__ import annotations

import tempfile

import pytest

from cadence.functions.columns import is_human, is_release, utc_day
from tests.builders import body, node, pages_df, t

PAGES = [
    [(1, 1, 11, 1, t(2024, 4, 1), body([node("a", t(2024, 3, 3), reviews=1, title="Release 1"),
                                        node("b", t(2024, 3, 25), author=("dep[bot]", "Bot"))]))],
    [(2, 1, 12, 1, t(2024, 4, 2), body([node("a", t(2024, 3, 4), reviews=2)], wrap=True)),
     # An error response, made up for the test.
     (3, 1, 13, 1, t(2024, 4, 2), '{"data": null, "errors": [{"message": "rate limited"}]}')],
    [(4, 2, 14, 1, t(2018, 1, 1), body([node("c", t(2017, 12, 31), labels=("release",)),
                                        node("a", t(2024, 3, 5), reviews=0, title="Release 0")])),
     (5, 2, 15, 1, t(2024, 5, 1), body([node("d", t(2024, 4, 30), repo="other/x")]))],
]


def land(spark, folder: str, group: int) -> None:
    pages_df(spark, PAGES[group]).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/pages"
    for g in range(len(PAGES)):
        land(spark, folder, g)
    return folder


def all_pages(spark):
    out = None
    for group in PAGES:
        df = pages_df(spark, group)
        out = df if out is None else out.unionByName(df)
    return out


def work() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_release_rule_is_exact(spark):
    df = spark.createDataFrame([("Release 1", ["x"], "main"), ("Released", ["release"], "main"),
                                ("release 1", ["RELEASE"], "main"), ("Release 1", [], "Main"),
                                ("【リリース】1", None, "master")], "title string, labelNames array<string>, baseRefName string")
    assert [r[0] for r in df.select(is_release()).collect()] == [True, True, False, False, True]
