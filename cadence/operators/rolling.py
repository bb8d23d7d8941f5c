"""Daily trailing-window counts and exact interpolated percentiles.

For each calendar date D between a start and an end day, a window of
lookback N covers the rows whose day lies in [D - N, D] (N + 1 dates, both
ends inclusive). A date gets a row only when its window holds a row; a date
with an empty window gets none. Percentiles interpolate linearly at rank
p * (n - 1) over the window's non-NULL values; counts include NULL values.

Plan, chosen for scale:

1. Pre-aggregate to one row per (day, keys, value) with its multiplicity.
   Repeated values collapse map-side before any shuffle, which bounds the
   data by distinct values rather than rows (whole-hour leads, sizes).
2. Expand each pre-aggregated row to the dates whose window it falls in:
   ``explode(sequence(day, least(day + N, end)))``. A trailing window is a
   range join of calendar and rows; the expansion replaces Spark's
   nested-loop plan for an inequality join with a fan-out of at most N + 1.
3. Locate each wanted rank from running sums of multiplicities over the
   window's sorted values.

Fine-grained values, such as seconds, hardly collapse in step 1. With
``bucket`` the first three steps see only whole buckets of values. They tell
which bucket holds a wanted rank, and only that bucket's values are then read
from the window's days. So a window costs as much as it has buckets and the
bucket has distinct values, however many rows it covers, and the result stays
exact.

The end day is a scalar (a one-row aggregate cross-joined as a broadcast),
so the whole result stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 1000  # of a KLL sketch: rank errors stay near 0.3 % of the window


def rolling_stats(
    rows: DataFrame,
    day: str,
    value: str,
    keys: Sequence[str] = (),
    lookbacks: Sequence[int] = (28,),
    percentiles: Sequence[float] = (0.5,),
    end_day: Column | str | None = None,
    start_day: Column | str | None = None,
    require_rows_in: int | None = None,
    approximate: bool = False,
    weight: str | None = None,
    bucket: int | None = None,
) -> DataFrame:
    """Trailing-window statistics for every date, optionally per key.

    Args:
        rows: input rows, one per observation; duplicates each count.
        day: DateType column giving each row's day.
        value: numeric column summarised by the percentiles (NULLs skipped).
        keys: grouping columns; windows are computed per key combination.
        lookbacks: window lengths N; each window covers N + 1 dates.
        percentiles: probabilities in [0, 1]; none for counts alone.
        end_day: last date reported; defaults to the latest day over all rows
            (all keys together). A date literal string or a Column.
        start_day: first date reported; defaults to the earliest day.
        require_rows_in: keep only dates whose window of this lookback holds
            a row; defaults to the longest lookback.
        approximate: summarise each day in a sketch and merge the sketches of
            a window, for whole-number values. A percentile is then one of the
            window's values, with a rank error well under 1 % of the window.
            Counts stay exact.
        weight: optional integer column giving each row's multiplicity (rows
            already counted per value); rows with weight 0 or less are dropped.
        bucket: width of the value buckets in which ranks are located first.
            Worth it for values with many distinct ones a day; the result is
            the same.

    Returns:
        ``date, *keys`` then, for each lookback N, ``count_N`` (bigint) and
        ``pct_N`` (array<double> in the order of ``percentiles``, NULL when the
        window has no non-NULL value).
    """
    keys = list(keys)
    lookbacks = sorted(set(int(n) for n in lookbacks))
    if not lookbacks or lookbacks[0] < 0:
        raise ValueError("lookbacks must be non-negative")
    longest = lookbacks[-1]
    required = longest if require_rows_in is None else int(require_rows_in)
    if required not in lookbacks:
        raise ValueError("require_rows_in must be one of the lookbacks")
    if approximate and weight is not None:
        raise ValueError("sketched percentiles take no weights")

    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    projected = rows.select(F.col(day).alias("_day"), *[F.col(k) for k in keys], F.col(value).alias("_v"),
                            w.alias("_w")).where(F.col("_day").isNotNull() & (F.col("_w") > 0))

    def expanded(counted: DataFrame) -> DataFrame:
        """Each row once for every date whose longest window holds it, with its age there."""
        # The start needs no bound: every row expands from its own day, which is
        # never before the first day. Only a missing end day needs a pass over
        # the rows, and it reads just their day column.
        if end_day is None:
            framed = counted.crossJoin(F.broadcast(projected.agg(F.max("_day").alias("_end"))))
        else:
            framed = counted.withColumn("_end", _as_date(end_day))
        first = F.col("_day") if start_day is None else F.greatest("_day", _as_date(start_day))
        last = F.least(F.date_add("_day", longest), F.col("_end"))
        return framed.select(*counted.columns, F.explode(F.when(first <= last, F.sequence(first, last))).alias("date")
                             ).withColumn("_age", F.datediff("date", "_day"))

    group, probs = ["date", *keys], [float(p) for p in percentiles]
    if approximate:
        daily = projected.groupBy("_day", *keys).agg(
            F.sum("_w").alias("_n"), F.kll_sketch_agg_bigint(F.col("_v").cast("bigint"), SKETCH_SIZE).alias("_s"))
        out = _sketched(expanded(daily), group, lookbacks, probs)
    elif not probs:
        out = _counted(expanded(projected.groupBy("_day", *keys).agg(F.sum("_w").alias("_n"))), group, lookbacks)
    else:
        counted = projected.groupBy("_day", *keys, "_v").agg(F.sum("_w").alias("_n"))
        if bucket is None:
            located = _located(expanded(counted), group, lookbacks, probs)
            out = _interpolated(located, group, lookbacks, probs, lambda n, i, side: F.col(f"_{side}{n}_{i}.value"))
        else:
            cell = F.floor(F.col("_v") / bucket)
            coarse = counted.groupBy("_day", *keys, cell.alias("_v")).agg(F.sum("_n").alias("_n"))
            located = _located(expanded(coarse), group, lookbacks, probs, merge=True)
            out = _refined(located, counted.withColumn("_cell", cell), keys, lookbacks, probs)
    return out if required == longest else out.where(F.col(f"count_{required}") > 0)


def _inside(n: int) -> Column:
    return F.col("_age") <= F.lit(n)


def _counted(expanded: DataFrame, group: list[str], lookbacks: list[int]) -> DataFrame:
    """Counts alone."""
    none = F.lit(None).cast("array<double>")
    counts = expanded.groupBy(*group).agg(
        *[F.sum(F.when(_inside(n), F.col("_n")).otherwise(F.lit(0))).alias(f"count_{n}") for n in lookbacks])
    return counts.select(*group, *[c for n in lookbacks for c in (F.col(f"count_{n}"), none.alias(f"pct_{n}"))])


def _sketched(expanded: DataFrame, group: list[str], lookbacks: list[int], probs: list[float]) -> DataFrame:
    """Counts, and percentiles from the merged sketches of a window's days."""
    merged = expanded.groupBy(*group).agg(*[c for n in lookbacks for c in (
        F.sum(F.when(_inside(n), F.col("_n")).otherwise(F.lit(0))).alias(f"count_{n}"),
        F.kll_merge_agg_bigint(F.when(_inside(n), F.col("_s"))).alias(f"_s{n}"))])
    ranks = F.array(*[F.lit(p) for p in probs])
    found = lambda n: F.when(F.kll_sketch_get_n_bigint(f"_s{n}") > 0,
                             F.kll_sketch_get_quantile_bigint(F.col(f"_s{n}"), ranks).cast("array<double>"))
    return merged.select(*group, *[c for n in lookbacks for c in (F.col(f"count_{n}"), found(n).alias(f"pct_{n}"))])


def _located(expanded: DataFrame, group: list[str], lookbacks: list[int], probs: list[float],
             merge: bool = False) -> DataFrame:
    """Counts of each window, and the values at the two ranks around each percentile.

    Rows carry a multiplicity ``_n``. For lookback N, a row holds the
    positions [before, before + m) of the window's sorted non-NULL values,
    where m is its multiplicity inside N and ``before`` the running sum of
    multiplicities of smaller values. The value at position k is that of the
    row whose range holds k. The window and the grouping share the (date,
    keys) partitioning, so there is one shuffle.

    Returns, for each lookback N and percentile i, ``count_N``, ``_totN`` (non-NULL
    values), and ``_loN_i`` and ``_hiN_i`` as ``struct<value, before>``. With
    ``merge``, a value is one row for all its days, so ``before`` counts
    smaller values only.
    """
    cols = []
    for n in lookbacks:
        cols.append(F.when(_inside(n), F.col("_n")).otherwise(F.lit(0)).alias(f"_c{n}"))
        cols.append(F.when(_inside(n) & F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0)).alias(f"_m{n}"))
    rows = expanded.select(*group, "_v", *cols)
    if merge:
        rows = rows.groupBy(*group, "_v").agg(*[F.sum(f"_{x}{n}").alias(f"_{x}{n}") for n in lookbacks for x in "cm"])
    whole = Window.partitionBy(*group)
    running = whole.orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.select(
        *group, "_v", *[F.col(f"_c{n}") for n in lookbacks], *[F.col(f"_m{n}") for n in lookbacks],
        *[F.sum(f"_m{n}").over(running).alias(f"_end{n}") for n in lookbacks],
        *[F.sum(f"_m{n}").over(whole).alias(f"_tot{n}") for n in lookbacks],
    )
    aggs = []
    for n in lookbacks:
        aggs += [F.sum(f"_c{n}").alias(f"count_{n}"), F.max(f"_tot{n}").alias(f"_tot{n}")]
        end, m = F.col(f"_end{n}"), F.col(f"_m{n}")
        before = end - m
        for i, p in enumerate(probs):
            for side, k in _ranks(n, p).items():
                holds = (m > 0) & (before <= k) & (k < end)
                found = F.struct(F.col("_v").alias("value"), before.alias("before"))
                aggs.append(F.max(F.when(holds, found)).alias(f"_{side}{n}_{i}"))
    return ranked.groupBy(*group).agg(*aggs)


def _ranks(n: int, p: float) -> dict[str, Column]:
    """The positions between which a percentile of lookback n lies."""
    h = F.lit(p) * (F.col(f"_tot{n}") - F.lit(1)).cast("double")
    return {"lo": F.floor(h), "hi": F.ceil(h)}


def _interpolated(located: DataFrame, group: list[str], lookbacks: list[int], probs: list[float],
                  value: Callable[[int, int, str], Column]) -> DataFrame:
    """The operator's result columns from the values at each percentile's two ranks."""
    result = [F.col(c) for c in group]
    for n in lookbacks:
        parts = []
        for i, p in enumerate(probs):
            h = F.lit(p) * (F.col(f"_tot{n}") - F.lit(1)).cast("double")
            lo, hi = value(n, i, "lo").cast("double"), value(n, i, "hi").cast("double")
            parts.append(lo + (h - F.floor(h)) * (hi - lo))
        result += [F.col(f"count_{n}"), F.when(F.col(f"_tot{n}") > 0, F.array(*parts)).alias(f"pct_{n}")]
    return located.select(*result)


def _refined(located: DataFrame, counted: DataFrame, keys: list[str], lookbacks: list[int], probs: list[float]) -> DataFrame:
    """Replace located buckets by the exact values at the wanted ranks.

    Args:
        located: the result of ``_located`` on buckets.
        counted: ``_day, *keys, _v, _n`` and the bucket ``_cell`` of each value.
    """
    group = ["date", *keys]
    kept = [c for n in lookbacks for c in (f"count_{n}", f"_tot{n}")]
    wanted = [F.struct(F.lit(n).alias("n"), k.alias("rank"), F.col(f"_{side}{n}_{i}.value").alias("cell"),
                       F.col(f"_{side}{n}_{i}.before").alias("before"))
              for n in lookbacks for i, p in enumerate(probs) for side, k in _ranks(n, p).items()]
    each = located.select(*group, F.struct(*kept).alias("_kept"), F.explode(F.array_distinct(F.array(*wanted))).alias("_w"))
    days = each.select("*", F.explode(F.sequence(F.date_sub("date", F.col("_w.n")), F.col("date"))).alias("_on"))
    values = counted.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_day", "_cell", "_v", "_n")
    same = (F.col("_on") == F.col("_day")) & (F.col("_w.cell") == F.col("_cell"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    # A left join: windows without any value keep their counts.
    found = days.join(values, same, "left").groupBy(*group, "_kept", "_w", "_v").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"))
    running = Window.partitionBy(*group, "_kept", "_w").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("_w.before") + F.sum("_n").over(running)
    placed = found.select(*group, "_kept", "_w", "_v", "_n", end.alias("_end"))
    holds = (F.col("_end") - F.col("_n") <= F.col("_w.rank")) & (F.col("_w.rank") < F.col("_end"))
    at = {(n, i, side): F.max(F.when(holds & (F.col("_w.n") == n) & (F.col("_w.rank") == k), F.col("_v")))
          for n in lookbacks for i, p in enumerate(probs) for side, k in _ranks(n, p).items()}
    flat = placed.select("*", *[F.col(f"_kept.{c}") for c in kept])
    picked = flat.groupBy(*group, *kept).agg(*[c.alias(f"_{side}{n}_{i}") for (n, i, side), c in at.items()])
    return _interpolated(picked, group, lookbacks, probs, lambda n, i, side: F.col(f"_{side}{n}_{i}"))


def _as_date(value: Column | str) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value).cast("date")


def date_bounds(rows: DataFrame, day: str, end_day: Column | str | None = None) -> DataFrame:
    """One row: the first day of ``rows`` and the last (or ``end_day``, e.g. today)."""
    out = rows.agg(F.min(day).alias("start_day"), F.max(day).alias("end_day"))
    if end_day is not None:
        out = out.withColumn("end_day", _as_date(end_day))
    return out


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every date from start_day to end_day inclusive; none when the end precedes the start."""
    first, last = F.col("start_day"), F.col("end_day")
    return bounds.select(F.explode(F.when(first <= last, F.sequence(first, last))).alias("date"))


def trailing_days(rows: DataFrame, day: str, lookback: int, end_day: Column | str | None = None) -> DataFrame:
    """Pair each row with every date whose trailing window of ``lookback`` days holds it.

    The range join ``date - lookback <= day <= date`` written as an expansion:
    each row yields its at most lookback + 1 dates, cut at the end day.
    """
    bounds = date_bounds(rows, day, end_day).select("end_day")
    last = F.least(F.date_add(F.col(day), lookback), F.col("end_day"))
    return rows.crossJoin(F.broadcast(bounds)).select(
        "*", F.explode(F.when(F.col(day) <= last, F.sequence(F.col(day), last))).alias("date")
    ).drop("end_day")
