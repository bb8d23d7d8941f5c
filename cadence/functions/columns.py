"""Column expressions for lead time, calendar buckets and the release rule.

Every expression is a built-in Spark expression, so it runs inside
whole-stage code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The release rule: target branches, title prefixes and label names, matched
# exactly (case, white space and Unicode as stored).
RELEASE_BRANCHES = ("main", "master")
RELEASE_TITLE_PREFIXES = ("Release ", "【リリース】")
RELEASE_LABELS = ("Release", "release")

BOT_TYPENAME = "Bot"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_c(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def week_start(ts: str | Column) -> Column:
    """Monday starting the UTC week of an instant."""
    return F.trunc(utc_day(ts), "week")


def lead_seconds(start: str | Column = "firstCommittedAt", end: str | Column = "mergedAt") -> Column:
    """Whole seconds from start to end, truncated toward zero; NULL if either is NULL."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return _div(micros, _MICROS_PER_SECOND)


def lead_hours(start: str | Column = "firstCommittedAt", end: str | Column = "mergedAt") -> Column:
    """Whole hours from start to end, truncated toward zero (-90 minutes is -1)."""
    return _div(lead_seconds(start, end), 3600)


def _div(num: Column, den: int) -> Column:
    # Integral division truncating toward zero: subtracting the remainder
    # (which takes the sign of the dividend) leaves an exact multiple.
    return ((num - (num % F.lit(den))) / F.lit(den)).cast("bigint")


def is_human(author: str | Column = "author") -> Column:
    """True when the author type is known and is not exactly 'Bot'.

    A NULL author or type is not human: such rows fail the bot test. The
    expression is never NULL and stays a plain conjunction, so both terms
    are pushed into the Parquet scan as nested-field filters.
    """
    typename = _c(author).getField("typename")
    return typename.isNotNull() & (typename != F.lit(BOT_TYPENAME))


def repo_owner(name: str | Column) -> Column:
    """Text of a repository name before its first '/'."""
    return F.substring_index(_c(name), "/", 1)


def title_match(title: str | Column = "title") -> Column:
    t = _c(title)
    cond = None
    for prefix in RELEASE_TITLE_PREFIXES:
        term = t.startswith(prefix)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def label_match(labels: str | Column = "labelNames") -> Column:
    arr = _c(labels)
    cond = F.exists(arr, lambda x: x.isin(*RELEASE_LABELS))
    return F.coalesce(cond, F.lit(False))


def branch_match(base: str | Column = "baseRefName") -> Column:
    # NULL only for a NULL branch, which filters and conditional counts treat
    # as false; left bare so the scan can prune by branch.
    return _c(base).isin(*RELEASE_BRANCHES)


def is_release(
    title: str | Column = "title",
    labels: str | Column = "labelNames",
    base: str | Column = "baseRefName",
) -> Column:
    """Exact release rule: release branch and (release title or release label). Bots count.

    NULL for a NULL branch (not a release in filters and counts); the branch
    term is pushed into the Parquet scan.
    """
    return branch_match(base) & (title_match(title) | label_match(labels))


def release_match(
    title: str | Column = "title",
    labels: str | Column = "labelNames",
    base: str | Column = "baseRefName",
) -> Column:
    """'title', 'label' or 'both' for a release, NULL otherwise."""
    t, lab = title_match(title), label_match(labels)
    return (
        F.when(~F.coalesce(branch_match(base), F.lit(False)), F.lit(None).cast("string"))
        .when(t & lab, F.lit("both"))
        .when(t, F.lit("title"))
        .when(lab, F.lit("label"))
    )
