"""Short digests of texts that stay alike when texts are alike.

Every three neighbouring bytes of a text fall into one of 256 buckets. The
digest keeps, for each bucket, only the quarter of the buckets' range that its
count lies in, and a code for the text's length. Two digests are compared
bucket by bucket; the difference has an upper bound, so it gives a likeness
from 0 to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
COST = np.array([0, 1, 3, 6])  # of quarters that lie so far apart
LENGTH_STEP = 1.2  # lengths within this ratio share a code

# A table for each byte of a triplet, filled by a rule that no library version can change, since digests are stored.
_MIX = np.frombuffer(b"".join(sha256(bytes([place, part])).digest() for place in range(3) for part in range(8)), np.uint8).reshape(3, 256)


def digest(text: bytes | None) -> str:
    """The digest in hexadecimal digits: two for the length, then two bits for each bucket. NULL is empty."""
    data = np.frombuffer(text or b"", np.uint8)
    code = min(255, round(math.log(len(data) + 1, LENGTH_STEP)))
    mixed = _MIX[0][data[:-2]] ^ _MIX[1][data[1:-1]] ^ _MIX[2][data[2:]]
    counts = np.bincount(mixed, minlength=BUCKETS)
    low, middle, high = np.partition(counts, (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4))[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarter = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    bits = quarter.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    return f"{code:02x}{bits.astype(np.uint8).tobytes().hex()}"


def _quarters(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return data[:, 0].astype(int), (data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(digests), -1)


def difference(a: pd.Series, b: pd.Series) -> np.ndarray:
    """From 0 to 1: the summed cost of all buckets and the length, as a share of the highest possible."""
    (n_a, q_a), (n_b, q_b) = _quarters(a), _quarters(b)
    cost = COST[np.abs(q_a.astype(np.int8) - q_b)].sum(axis=1) + np.minimum(np.abs(n_a - n_b), BUCKETS // 4)
    return cost / (BUCKETS * COST[-1] + BUCKETS // 4)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal digests, down to 0. NULL where either digest is."""

    @F.pandas_udf("double")
    def like(x: pd.Series, y: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=x.index, dtype="float64")
        both = x.notna() & y.notna()
        if both.any():
            out[both] = 1 - difference(x[both], y[both])
        return out

    return F.nanvl(like(a, b), F.lit(None).cast("double"))


def digested(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their digests.

    Args:
        texts: the new column for each text column that it is made from.

    All other columns and all rows stay.
    """
    kept = [c for c in docs.columns if c not in texts.values()]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` string" for c in texts)])

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([digest(t) for t in batch.column(i).cast(pa.binary()).to_pylist()], pa.string())
                    for i in range(len(kept), batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], [*kept, *texts])

    return docs.select(*(F.col(f"`{c}`") for c in kept), *(F.col(c).cast("string").alias(f"text_{i}") for i, c in enumerate(texts.values()))
                       ).mapInArrow(batches_of, schema)
