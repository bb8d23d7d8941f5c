"""Size checks guarding broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor. Dimension tables
# (teams, bridges, allow-lists, bounds) stay far below it; above it the
# join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast when it holds at most max_rows rows.

    Counting runs a job over df, which is meant for small dimension tables;
    ``limit(max_rows + 1)`` stops the count as soon as the bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
