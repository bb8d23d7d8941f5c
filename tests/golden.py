"""A seven-pull-request fixture whose expected series are worked out by hand.

The rows are made up for the tests. They cover a title match, a label
match, a bot release, a wrong branch, wrong-case near misses, a negative
lead time, a NULL author with no first commit, a shared repository, a
team outside the allow-list and a team without repositories.
"""

from __future__ import annotations

import datetime as dt

from cadence.schemas import PULL_REQUEST_SCHEMA, TEAM_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.date(2021, 3, 20)


def ts(month: int, day: int, h: int, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2021, month, day, h, m, s, tzinfo=UTC)


# id, repository, author type, base, title, labels, mergedAt, lead seconds
ROWS = [
    ("1", "acme/a", "User", "main", "Release 1.0", [], ts(1, 1, 10), 5400),
    ("2", "acme/shared", "User", "main", "Fix", ["release"], ts(1, 1, 23, 59, 59), 14400),
    ("3", "acme/a", "Bot", "master", "【リリース】1.1", [], ts(1, 2, 0), 3599),
    ("4", "acme/b", "User", "develop", "Release 2", [], ts(1, 9, 12), 36000),
    ("5", "acme/c", "User", "main", "release 3", ["RELEASE"], ts(1, 29, 12), 7200),
    ("6", "acme/a", "User", "main", "Released", ["bug"], ts(1, 30, 12), -5400),
    ("7", "acme/none", None, "main", "Tidy", ["Release"], ts(3, 15, 12), None),
]

TEAMS = [
    ("alpha", ["acme/a", "acme/shared"]),
    ("beta", ["acme/b", "acme/shared"]),
    ("gamma", ["acme/c"]),
    ("delta", []),
]
ALLOWLIST = ["alpha", "beta", "delta"]


def pull_requests(spark):
    data = []
    for pid, repo, typename, base, title, labels, merged, lead in ROWS:
        author = None if typename is None else (f"user{pid}", typename)
        first = None if lead is None else merged - dt.timedelta(seconds=lead)
        data.append((pid, title, author, f"https://example.com/pull/{pid}", merged - dt.timedelta(hours=1), merged,
                     10, 5, first, int(pid), (repo,), base, f"topic-{pid}", (1,), labels))
    return spark.createDataFrame(data, PULL_REQUEST_SCHEMA)


def teams(spark):
    return spark.createDataFrame([(n, ([(r,) for r in repos],)) for n, repos in TEAMS], TEAM_SCHEMA)


def allowlist(spark):
    return spark.createDataFrame([(n,) for n in ALLOWLIST], "teamName string")


def days(month_a: int, day_a: int, month_b: int, day_b: int) -> list[dt.date]:
    a, b = dt.date(2021, month_a, day_a), dt.date(2021, month_b, day_b)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
