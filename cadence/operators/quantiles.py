"""Exact interpolated percentiles per group, with hot groups split across tasks.

A group's percentile needs the rank of its values, which a plain window
computes in one task per group. Here the rows are range-partitioned by
(group, value), so a group holding a large share of all rows spans many
partitions. Each partition's weight per group gives its offset within the
group (a small table: one row per partition and group); adding the running
weight inside the partition gives every row its global positions
[end - weight, end). The two positions around p * (n - 1) are then read and
interpolated. No task ever holds more than one partition's rows, and no
group is gathered in one place.

Rows carry weights (multiplicities) so that inputs pre-counted per value, or
windows of expanded rows, are handled without repeating rows. Several
weight columns can be given at once; each yields its own percentiles over
the same sorted values (the rolling windows use one per lookback).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.sizing import broadcast_if_small
from cadence.session import checkpoint_root


def weighted_percentiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    weights: dict[str, Column] | None = None,
    percentiles: Sequence[float | Callable[[Column], Column]] = (0.5,),
    partitions: int | None = None,
) -> DataFrame:
    """Exact percentiles of ``value`` per ``group``, NULL values skipped.

    Args:
        rows: input rows.
        group: grouping columns.
        value: numeric column.
        weights: name -> non-negative integer weight column; each name gives an
            output column ``name`` of array<double> (NULL when the group has no
            positive weight on a non-NULL value). Default: ``{"pct": 1}``.
        percentiles: probabilities in [0, 1], or functions from a group's
            weight n to a position between 0 and n - 1.
        partitions: range partitions; defaults to the session's shuffle
            partitions.

    Returns:
        one row per group present in ``rows`` with a non-NULL value.
    """
    group = list(group)
    weights = weights or {"pct": F.lit(1)}
    names = list(weights)
    spark = rows.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = rows.select(*group, F.col(value).alias("_v"),
                       *[F.col(c).alias(c) if isinstance(c, str) else c.cast("bigint").alias(f"_w_{n}")
                         for n, c in weights.items()])
    base = base.where(F.col("_v").isNotNull())
    # Equal values collapse to one weighted row first (partial aggregation),
    # so a group repeating few values stays small whatever its row count.
    counted = base.groupBy(*group, "_v").agg(*[F.sum(f"_w_{n}").alias(f"_w_{n}") for n in names])
    ranged = _ranged(counted, group + ["_v"], n_parts)
    per_part = ranged.groupBy("_pid", *group).agg(*[F.sum(f"_w_{n}").alias(f"_pw_{n}") for n in names])
    order = Window.partitionBy(*group).orderBy("_pid")
    whole = Window.partitionBy(*group)
    offsets = per_part.select(
        "_pid", *group,
        *[(F.sum(f"_pw_{n}").over(order) - F.col(f"_pw_{n}")).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_pw_{n}").over(whole).alias(f"_tot_{n}") for n in names],
    )
    located = join_null_safe(ranged, broadcast_if_small(offsets), ["_pid", *group])
    running = Window.partitionBy("_pid", *group).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    positioned = located.select(
        *group, "_v",
        *[F.col(f"_w_{n}") for n in names],
        *[F.col(f"_tot_{n}") for n in names],
        *[(F.col(f"_off_{n}") + F.sum(f"_w_{n}").over(running)).alias(f"_end_{n}") for n in names],
    )
    conds, aggs = [], []
    for n in names:
        tot, end, w = F.col(f"_tot_{n}"), F.col(f"_end_{n}"), F.col(f"_w_{n}")
        for i, p in enumerate(percentiles):
            h = p(tot).cast("double") if callable(p) else F.lit(float(p)) * (tot - F.lit(1)).cast("double")
            for side, k in (("lo", F.floor(h)), ("hi", F.ceil(h))):
                holds = (w > 0) & (end - w <= k) & (k < end)
                conds.append(holds)
                aggs.append(F.max(F.when(holds, F.col("_v"))).alias(f"_{side}_{n}_{i}"))
            aggs.append(F.max(h - F.floor(h)).alias(f"_f_{n}_{i}"))
    hit = conds[0]
    for c in conds[1:]:
        hit = hit | c
    picked = positioned.where(hit).groupBy(*group).agg(*aggs)
    present = per_part.select(*group).distinct()
    out = join_null_safe(present, picked, group, "left")
    result = [F.col(g) for g in group]
    for n in names:
        parts = [F.col(f"_lo_{n}_{i}").cast("double")
                 + F.col(f"_f_{n}_{i}") * (F.col(f"_hi_{n}_{i}").cast("double") - F.col(f"_lo_{n}_{i}").cast("double"))
                 for i in range(len(percentiles))]
        result.append(F.when(F.col(f"_lo_{n}_0").isNull(), F.lit(None).cast("array<double>"))
                      .otherwise(F.array(*parts)).alias(n))
    return out.select(*result)


def _ranged(rows: DataFrame, keys: list[str], n_parts: int) -> DataFrame:
    """Range-partition rows by keys and tag each with its partition, checkpointed.

    Range boundaries come from a sample and can differ between executions,
    so the tagged rows are checkpointed to the shared checkpoint folder: every
    later use, and every recomputation after a lost executor, sees the same
    partition of each row.
    """
    checkpoint_root(rows.sparkSession)
    tagged = rows.repartitionByRange(n_parts, *[F.col(k) for k in keys]).withColumn("_pid", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns where NULL matches NULL (grouping keys may be NULL)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def grouped_percentiles(rows: DataFrame, group: Sequence[str], value: str | Column,
                        percentiles: Sequence[float], name: str = "pct") -> DataFrame:
    """Unweighted exact percentiles of a value per group (hot groups split across tasks)."""
    col = F.col(value) if isinstance(value, str) else value
    base = rows.select(*group, col.alias("_value"))
    return weighted_percentiles(base, group, "_value", {name: F.lit(1)}, percentiles)


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Each row with the ``carry`` columns of the previous row of its group (``_prev_{c}``).

    Rows are ordered by ``order`` within a group; the first row of a group
    gets NULLs. The rows are range-partitioned by (group, order), so a large
    group spans many tasks. Inside a partition the previous row comes from a
    window; a partition's first row takes the last row of the group in the
    preceding partitions, from a small per-partition table.
    """
    group, order, carry = list(group), list(order), list(carry)
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(rows, group + order, n_parts)
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    per_part = ranged.groupBy("_pid", *group).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    before = Window.partitionBy(*group).orderBy("_pid")
    carried = per_part.select("_pid", *group, F.lag("_last").over(before).alias("_carry"))
    located = join_null_safe(ranged, broadcast_if_small(carried), ["_pid", *group])
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    first = F.row_number().over(local) == 1
    out = located
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.when(first, F.col(f"_carry.{c}")).otherwise(F.lag(c).over(local)))
    return out.drop("_pid", "_carry")


def gaps_between(rows: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Each row with the previous ``order`` value of its group (``_prev``), NULL for the first."""
    return with_previous(rows, group, [order], [order]).withColumnRenamed(f"_prev_{order}", "_prev")
