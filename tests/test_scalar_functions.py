"""The values of the marts' scalar functions on worked-out rows."""

from __future__ import annotations

import datetime as dt
import json

from cadence.jobs.operators import scalar_functions
from tests.builders import stored_df, t


def test_values(spark, tmp_path):
    def row(pid, title, first, merged, repo, base, labels):
        return pid, title, ("bob", "User"), "u", merged, merged, 1, 1, first, 1, (repo,), base, "h", (0,), labels

    merged = t(2024, 3, 1, 0, 30)
    stored_df(spark, [
        row("a", "Release 7", t(2024, 2, 29, 23, 0), merged, "o/x", "main", ["bug", "release"]),
        row("b", "release 7", merged + dt.timedelta(minutes=90), merged, "o/y", "topic", ["Release"]),
        row("c", None, None, merged, None, "master", []),
    ]).write.parquet(f"{tmp_path}/pull_requests.parquet")
    a, b, c = (r.asDict() for r in scalar_functions(spark, str(tmp_path)).orderBy("id").collect())
    for r in (a, b, c):
        assert (r["merge_day"], r["window_start"], r["window_dates"]) == (dt.date(2024, 3, 1), dt.date(2024, 2, 2), 29)
        assert r["merged_iso"] == "2024-03-01T00:30:00Z"
        assert abs(r["today"] - dt.datetime.now(dt.timezone.utc).date()) <= dt.timedelta(days=1)
    names = ("lead_seconds", "lead_hours", "lead_hours_exact", "release_title", "release_label", "is_release", "first_label", "repo_day_key")
    assert [a[n] for n in names] == [5400, 1, 1.5, True, True, True, "bug", "o/x2024-03-01"]
    assert [b[n] for n in names] == [-5400, -1, -1.5, False, True, False, "Release", "o/y2024-03-01"]
    assert [c[n] for n in names] == [None, None, None, False, False, False, None, "2024-03-01"]
    assert json.loads(a["record_json"]) == {"id": "a", "title": "Release 7", "author": {"login": "bob", "typename": "User"}}
