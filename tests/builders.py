"""Small landed pages and stored rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from cadence.schemas import PR_PAGES_SCHEMA, PULL_REQUEST_SCHEMA

UTC = dt.timezone.utc


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def node(pid: str, merged: dt.datetime | None, repo: str = "orbitfox/app", reviews: int = 1,
         labels=("bug",), author=("alice", "User"), commits=True, title: str = "Change", base: str = "main",
         **extra) -> dict:
    """One raw search node in the API's shape."""
    n = {
        "id": pid,
        "title": title,
        "author": None if author is None else {"__typename": author[1], "login": author[0]},
        "url": f"https://git.example.com/{repo}/pull/1",
        "number": 1,
        "repository": {"nameWithOwner": repo},
        "createdAt": iso((merged or dt.datetime(2024, 1, 1, tzinfo=UTC)) - dt.timedelta(hours=2)),
        "mergedAt": None if merged is None else iso(merged),
        "additions": 10,
        "deletions": 2,
        "commits": {"nodes": [{"commit": {"authoredDate": iso((merged or dt.datetime(2024, 1, 1, tzinfo=UTC))
                                                             - dt.timedelta(hours=5))}}] if commits else []},
        "baseRefName": base,
        "headRefName": "topic",
        "reviews": {"totalCount": reviews},
        "labels": {"nodes": [{"name": x} for x in labels]},
    }
    n.update(extra)
    return n


def body(nodes: list[dict], wrap: bool = False, has_next: bool = False) -> str:
    page = {"search": {"nodes": nodes, "pageInfo": {"endCursor": "c", "hasNextPage": has_next}}}
    return json.dumps({"data": page} if wrap else page)


def pages_df(spark, pages: list[tuple]):
    """pages: (page_id, run_id, fetch_id, page_no, fetched_at, body)."""
    rows = []
    for page_id, run_id, fetch_id, page_no, fetched, text in pages:
        rows.append((page_id, run_id, fetch_id, fetched - dt.timedelta(days=1), fetched, page_no, fetched, text))
    return spark.createDataFrame(rows, PR_PAGES_SCHEMA)


def stored_row(pid: str, merged: dt.datetime | None, reviews: int = 0, repo: str = "orbitfox/app",
               title: str = "Stored") -> tuple:
    return (pid, title, ("bob", "User"), "u", merged, merged, 1, 1, merged, 1, (repo,), "main", "h",
            (reviews,), ["old"])


def stored_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PULL_REQUEST_SCHEMA)


def t(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)
