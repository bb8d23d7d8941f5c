"""Stretches of a text that repeat with a period, found by internal pattern matching.

A run is a stretch of words in which each word equals the one a period before
it, as long as at least four periods. Boilerplate, generation loops and broken
exports leave such runs.

Search. Texts are cut into blocks of 2, 4, 8, ... words. A run with period p
holds a whole block of the length that follows p - 1 in that list, and another
occurrence of that block exactly p words before or after it. So each block asks
for its next occurrences on both sides. All suffixes that begin with the block
stand side by side in the suffix array, and a wavelet tree over the array gives
the next larger and the next smaller position among them. Occurrences that
overlap so much form a progression, whose difference is the candidate period.
The run is then extended to both sides as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4  # a run repeats its period at least so many times
SHORTEST = 6  # words
GATHERED = 1 << 17  # words searched at once; a longer text is searched by itself

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """Counts and picks values within ranges of an array of numbers from 0."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # from the highest bit down: the bit, and how many values before each place lack it
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~one, dtype=np.int32)))))
            values = np.concatenate((values[~one], values[one]))

    @staticmethod
    def _down(zeros: np.ndarray, one: np.ndarray, place: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.where(one, zeros[-1] + place - before, before)

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than its limit."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = self._down(zeros, one, low, a), self._down(zeros, one, high, b)
        return count

    def pick(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each range that has so many smaller ones in it."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            low, high = self._down(zeros, one, low, a), self._down(zeros, one, high, b)
        return value


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort the suffixes of a text by their first 1, 2, 4, ... symbols, until all differ.

    The last symbol must occur once. Returns the sorted starts, and for each of
    these lengths the name of every suffix: the first place of those that begin
    with the same symbols.
    """
    order = np.argsort(text)
    slots, key, name, names = np.arange(len(text)), text[order], np.zeros(len(text), np.int64), []
    while True:
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        name = name.copy()
        name[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        names.append(name)
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        if not len(slots):
            return order, names
        at = order[slots]
        key = name[at] << 32 | name[at + (1 << len(names) - 1)]
        by = np.argsort(key)
        order[slots], key = at[by], key[by]


def _agreeing(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many symbols from places a and b on agree, or how many before them; a is less than b."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(names))):
        step = 1 << level
        x, y = (a - length - step, b - length - step) if back else (a + length, b + length)
        length += step * ((x >= 0) & (names[level][np.maximum(x, 0)] == names[level][np.maximum(y, 0)]))
    return length


def periodic_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The runs of several texts.

    Args:
        words: a number for each word, from 0, texts one after another.
        ends: where each text ends.

    Returns:
        Rows ``text, start, length, period``, sorted; starts count from the text's first word.
    """
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(ends)), sizes)
    # Words of different texts never match, and a mark of its own closes each text.
    text = np.empty(len(words) + len(ends), np.int64)
    text[np.arange(len(words)) + owner] = owner * (words.max(initial=0) + 1) + words
    closing = ends + np.arange(len(ends))
    text[closing] = -1 - np.arange(len(ends))
    if not len(text):
        return np.empty((0, 4), np.int64)
    order, names = suffix_array(text)

    blocks = []
    for level, name in enumerate(names[1:], 1):
        at = np.arange(0, len(text), 1 << level)
        low = name[at]
        count = np.bincount(name, minlength=len(text))[low]
        again = count > 1
        blocks.append(np.stack((at, low, low + count, np.full(len(at), 1 << level)))[:, again])
    at, low, high, size = np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64)
    tree = WaveletTree(order)
    rank = tree.below(low, high, at)
    after, before = rank + 1 < high - low, rank > 0
    left = np.concatenate((at[after], tree.pick(low[before], high[before], rank[before] - 1)))
    right = np.concatenate((tree.pick(low[after], high[after], rank[after] + 1), at[before]))
    size = np.concatenate((size[after], size[before]))
    # Shorter periods are found through shorter blocks.
    near = (right - left <= size) & ((right - left > size // 2) | (size == 2))
    left, right = left[near], right[near]

    period = right - left
    start = left - _agreeing(names, left, right, back=True)
    length = right + _agreeing(names, left, right, back=False) - start
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    of = np.searchsorted(closing, start)
    return np.unique(np.stack((of, start - (closing - sizes)[of], period, length), axis=1), axis=0)[:, [0, 1, 3, 2]]


def _texts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts, and where each text's words end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[np.cumsum(sizes)]
    return words.filter(real), ends.astype(np.int64)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        words, ends = _texts(batch.column(1))
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        found, first = [np.empty((0, 4), np.int64)], 0
        while first < len(ends):
            begin = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + GATHERED, side="right")))
            runs = periodic_runs(codes[begin:ends[last - 1]], ends[first:last] - begin)
            runs[:, 0] += first
            found.append(runs)
            first = last
        of, start, length, period = np.concatenate(found).T
        # A word is dropped where more runs have passed their first period than have ended.
        begins = np.concatenate(([0], ends[:-1]))
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, begins[of] + start + period, 1)
        np.add.at(change, begins[of] + start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        left = np.concatenate(([0], np.concatenate(([0], np.cumsum(kept)))[ends])).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
        offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(ends))))).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(ends, prepend=0)), pa.ListArray.from_arrays(offsets, runs), texts],
            ["id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Find the runs of every text, and what is left of it when each keeps only its first period.

    Words are what ASCII white space separates. Returns ``id, n_words, runs,
    collapsed`` for every row of docs, repeated rows included: the runs sorted
    by start, then period, counted in words from 0, and the words that stay,
    joined by single spaces. NULL and empty texts have no words and an empty
    result. Each text is searched by itself, so nothing is shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_searched, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, runs {RUNS}, collapsed string")
