"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has 64 bits; a bit is set when more than half of the
document's word shingles have it set in their XXH64. Fingerprints link when
they differ in few bits, and links join documents into components.

Search. Two fingerprints within d bits of each other agree on at least two of
d + 2 blocks of bits, whatever the bits are. So each distinct fingerprint goes
to one group for every pair of blocks. Within a group, fingerprints are sorted
by Gray rank, which puts those with long common patterns side by side. Runs of
them form the nodes of a tree. A node holds the bits that all its members
share; comparing two nodes adds up the differences in bits that no node above
them has compared yet, and the pair is dropped with everything below it as
soon as the sum exceeds d. The search is exact.

A group that many fingerprints fall into is cut up once more: its members still
differ in few of the bits left, so they agree on two of d + 2 blocks of those.
At d = 2 such a smaller group has 16 free bits and thus no more than 65,536
members, whatever the corpus holds.

Copies of one text share one fingerprint, so a group of copies costs one entry
however large it is. A group's links leave as a spanning forest, never as all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import in_small_batches, stored
from cadence.llm.components import components

SEED = 42
FAN = 16  # members of a tree node
PAIRS = 1 << 20  # node pairs compared at once
ROWS = 1 << 19  # rows gathered before a search; groups that are likely to be longer are cut up


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; a text without words has 0."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text, width) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, width: int = 3) -> DataFrame:
    """``id, fingerprint`` (signed bigint) of every document."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return in_small_batches(rows).mapInArrow(partial(_fingerprints, width=width), "id bigint, fingerprint bigint")


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit pattern in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(distance: int, fixed: int = 0) -> list[int]:
    """A mask for each pair of the distance + 2 blocks that the bits outside ``fixed`` are cut into, together with those in it."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    edges = [len(free) * i // (distance + 2) for i in range(distance + 3)]
    blocks = [sum(1 << bit for bit in free[lo:hi]) for lo, hi in zip(edges, edges[1:])]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def _keys(masks: list[int], first: int) -> Column:
    """The group of a fingerprint under each mask; groups of different masks have different parts, counted from first."""
    signed = (m - (1 << 64) if m >> 63 else m for m in masks)
    return F.array(*(F.struct(F.lit(first + i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))


def forest(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Give each of n nodes the smallest node that the links a-b and earlier labels join it to."""
    label = np.arange(n) if label is None else label
    while True:
        x, y = label[a], label[b]
        if not (apart := x != y).any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(jump := label[label], label):
            label = jump


class GrayTree:
    """Nodes over fingerprints that are sorted by group, then by Gray rank."""

    def __init__(self, bits: np.ndarray, group: np.ndarray):
        self.levels = []  # from the leaves up: first child, number of children, common bits, their values
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[first, len(bits)])
        every, some = bits, bits
        self.levels.append((None, None, np.full(len(bits), ~np.uint64(0)), bits))
        while True:
            place = np.arange(len(every)) - np.repeat(first, sizes)
            start = np.flatnonzero(place % FAN == 0)
            every, some = np.bitwise_and.reduceat(every, start), np.bitwise_or.reduceat(some, start)
            self.levels.append((start, np.diff(np.r_[start, len(place)]), ~(every ^ some), every))
            sizes = -(-sizes // FAN)
            first = np.cumsum(sizes) - sizes
            if sizes.max() == 1:
                break

    def links(self, distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest place that links within its group lead to."""
        n, top = len(self.levels[0][3]), len(self.levels) - 1
        roots = np.arange(len(self.levels[top][3]))
        _, _, shared, _ = self.levels[top]
        work = [(top, roots, roots, np.zeros(len(roots), np.int64), shared)]
        label = np.arange(n)
        while work:
            level, x, y, apart, known = work.pop()
            start, size, _, _ = self.levels[level]
            pairs = size[x] * size[y]
            if pairs.sum() > PAIRS and len(x) > 1:
                half = len(x) // 2
                work += [(level, x[half:], y[half:], apart[half:], known[half:]), (level, x[:half], y[:half], apart[:half], known[:half])]
                continue
            of = np.repeat(np.arange(len(x)), pairs)
            at = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            i, j = start[x][of] + at // size[y][of], start[y][of] + at % size[y][of]
            wanted = i < j if level == 1 else i <= j
            of, i, j = of[wanted], i[wanted], j[wanted]
            _, _, shared, value = self.levels[level - 1]
            new = shared[i] & shared[j] & ~known[of]
            apart = apart[of] + np.bitwise_count((value[i] ^ value[j]) & new)
            near = apart <= distance
            of, i, j, apart, new = of[near], i[near], j[near], apart[near], new[near]
            if level == 1:
                label = forest(n, i, j, label)
            elif len(i):
                work.append((level - 1, i, j, apart, known[of] | new))
        return label


def _search(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], distance: int) -> pa.RecordBatch:
    """Links among the fingerprints of whole groups: each to the first one of its component."""
    table, key, bits = (np.concatenate(x) for x in zip(*rows))
    group = np.cumsum(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
    several = np.bincount(group)[group] > 1
    bits, group = bits[several], group[several]
    label = GrayTree(bits.view(np.uint64), group).links(distance) if len(bits) else np.arange(0)
    linked = label != np.arange(len(label))
    return pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[label[linked]])], ["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    held: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = tuple(batch.column(i).to_numpy() for i in range(3))
        if sum(len(x[2]) for x in held) >= ROWS:
            changes = np.flatnonzero((rows[0] != held[-1][0][-1]) | (rows[1] != held[-1][1][-1]))
            if len(changes):
                cut = changes[0]
                yield _search([*held, tuple(x[:cut] for x in rows)], distance)
                held, rows = [], tuple(x[cut:] for x in rows)
        held.append(rows)
    if held:
        yield _search(held, distance)


def grouped(distinct: DataFrame, distance: int, large: int = ROWS) -> DataFrame:
    """``fingerprint, part, key``: the groups in which each fingerprint meets all that are near it.

    Groups that seem to have more than about ``large`` members, judged by a
    share of all fingerprints, are cut up. Either way every link is found.
    """
    masks = block_masks(distance)
    groups = distinct.select("fingerprint", F.explode(_keys(masks, 0)).alias("to")).select("fingerprint", "to.part", "to.key")
    share = max(1, large // 512)
    crowded = groups.where(F.pmod(F.xxhash64("fingerprint"), F.lit(share)) == 0).groupBy("part", "key").count().where(
        F.col("count") > large // share).select("part", "key", F.lit(True).alias("crowded"))
    own = F.array(F.struct("part", "key"))
    smaller = own
    for part, mask in enumerate(masks):
        smaller = F.when(F.col("part") == part, _keys(block_masks(distance, mask), (part + 1) * len(masks))).otherwise(smaller)
    to = F.explode(F.when(F.col("crowded"), smaller).otherwise(own)).alias("to")
    return groups.join(stored(crowded, "crowded-groups"), ["part", "key"], "left").select("fingerprint", to).select("fingerprint", "to.part", "to.key")


def near_links(distinct: DataFrame, distance: int, large: int = ROWS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within distance bits of each other."""
    groups = (grouped(distinct, distance, large)
              .select("part", "key", "fingerprint", gray_rank(F.col("fingerprint")).alias("rank"))
              .repartition("part", "key").sortWithinPartitions("part", "key", "rank")
              .select("part", "key", "fingerprint"))
    return groups.mapInArrow(partial(_groups, distance=distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, width: int = 3, distance: int = 2) -> DataFrame:
    """Join documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns ``id, fingerprint, component`` for every row of docs, repeated rows
    included; component is the smallest id that can be reached. Documents
    without words, NULL texts among them, have the fingerprint 0 and link as
    any other. NULL ids stay, and count for no component's smallest id.
    """
    rows = stored(fingerprints(docs, id_column, text_column, width), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct, distance))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(placed.join(least, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")
