"""Packing documents into training sequences without changing their order.

The tokens of a part of the table form one stream. It may be cut at the end of
a document at no cost, at the end of a sentence for a small penalty, and inside
a longer sentence for a larger one. Dynamic programming finds the cuts with
the least padding plus penalties: the cost of ending a sequence at a place is
the least value among all places up to one sequence length before it, and a
monotone queue keeps that value at hand, so time grows with the number of
places.

Each task packs what it reads, a group of documents at a time. The last,
unfinished sequence of a group is carried to the next, so only the last one of
a task can hold much padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import in_small_batches, worker_store
from cadence.llm.tokens import encoder

LENGTH = 2048
SENTENCE, INSIDE = 4, 12  # penalties, in tokens of padding, for cutting after a sentence and within one
STEP = 24  # a longer sentence may be cut wherever so many of its tokens have passed
GROUP, GROUP_BYTES = 1000, 16 << 20  # documents packed at once; fewer if their ids take so many bytes

SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def cuts(places: np.ndarray, penalty: np.ndarray, length: int = LENGTH) -> list[int]:
    """Choose where sequences end, at the least padding plus penalties.

    Args:
        places: allowed cuts in ascending order, 0 first; neighbours are at most ``length`` apart.
        penalty: the cost of a cut at each place.

    Returns:
        Indices of the places chosen, 0 first. What follows the last one is shorter than a sequence and still open.
    """
    at, cost = places.tolist(), penalty.tolist()
    best, before = [0.0] * len(at), [0] * len(at)
    queue = deque([(0, 0.0, 0)])  # place, cost of starting a sequence there and filling it, index
    for j in range(1, len(at)):
        p = at[j]
        while queue[0][0] < p - length:
            queue.popleft()
        _, value, before[j] = queue[0]
        best[j] = total = value + length - p + cost[j]
        value = total + p
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((p, value, j))
    last = min((j for j in range(len(at) - 1, -1, -1) if at[j] > at[-1] - length), key=best.__getitem__)
    chosen = [last]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return chosen[::-1]


def allowed(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, and their penalties. closes: which token ids end a sentence."""
    penalty = np.full(len(ids) + 1, np.inf, np.float32)
    penalty[1:][closes[ids]] = SENTENCE
    penalty[doc_ends] = 0
    penalty[0] = 0
    ends = np.flatnonzero(penalty < np.inf)
    for a in np.flatnonzero(np.diff(ends) > STEP):
        inside = penalty[ends[a] + STEP:ends[a + 1]:STEP]
        inside[:] = INSIDE
    places = np.flatnonzero(penalty < np.inf)
    return places, penalty[places]


def sentence_ends(tokenizer) -> np.ndarray:
    """For each token id of a byte-level tokenizer, whether it ends a sentence or a line."""
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        closes[i] = token.endswith(("Ċ", "。")) or token.strip("Ġ").rstrip("\"')").endswith((".", "!", "?"))
    return closes


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end: int, length: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer.value)
    store, key = worker_store(), ("sentence ends", id(encode))
    closes = store[key] = store[key] if key in store else sentence_ends(encode.tokenizer)
    tail = np.uint32(end).tobytes()
    sequence = TaskContext.get().partitionId() << 33  # as monotonically_increasing_id numbers rows
    held: list[tuple[int | None, int, int, bytes]] = []  # document, start within it, its tokens, ids

    def pack(stream: list, last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held, sequence
        ids = b"".join(x[3] for x in stream)
        ends = np.cumsum([len(x[3]) // 4 for x in stream])
        places, penalty = allowed(np.frombuffer(ids, "<u4"), ends, closes)
        chosen = places[cuts(places, penalty, length)]
        # Pieces lie between neighbours among the ends of documents and the cuts.
        total = int(ends[-1])
        edges = np.unique(np.concatenate([[0], ends, chosen]))
        a, b = edges[:-1], edges[1:]
        doc, window = np.searchsorted(ends, a, side="right"), np.searchsorted(chosen, a, side="right") - 1
        starts = ends - [len(x[3]) // 4 for x in stream]
        begin = a - starts[doc] + np.array([x[1] for x in stream])[doc]
        done = len(a) if last else int(np.searchsorted(a, chosen[-1]))
        pieces = [ids[4 * i:4 * j] for i, j in zip(a.tolist(), b.tolist())]
        held = [(stream[d][0], int(s), stream[d][2], piece) for d, s, piece in zip(doc[done:], begin[done:], pieces[done:])]
        column = lambda x: pa.array(np.asarray(x[:done], np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array([stream[d][0] for d in doc[:done]], pa.int64()), column(begin), column(b - a),
             column(np.array([x[2] for x in stream])[doc]), column(sequence + window), column(a - chosen[window]),
             pa.array(pieces[:done], pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        sequence += len(chosen) - (chosen[-1] == total or not last)

    group: list[tuple[int | None, int, int, bytes]] = []
    size = 0
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        at = 0
        while at < len(keys):
            found = encode.encode(texts.slice(at, GROUP - len(group)).to_pylist())
            group += [(key, 0, len(x) // 4 + 1, x + tail) for key, x in zip(keys[at:at + len(found)], found)]
            at += len(found)
            size += sum(map(len, found))
            if len(group) == GROUP or size >= GROUP_BYTES:
                yield from pack(held + group, False)
                group, size = [], 0
    if group:
        yield from pack(held + group, False)
    if held:
        yield from pack(held, True)


def pack_documents(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, end: int, length: int = LENGTH) -> DataFrame:
    """Pack all documents, in the order in which the table holds them, into sequences of at most length tokens.

    Args:
        tokenizer: the definition of a byte-level tokenizer.
        end: the id that closes each document.

    Returns:
        One row for each piece of a document: ``id``, ``start`` and ``length`` in the document, ``doc_tokens``,
        ``sequence_id`` and ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers.
        NULL and empty texts give the end id alone. Repeated rows are packed each. An empty table gives no rows.
    """
    given = docs.sparkSession.sparkContext.broadcast(tokenizer)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text.alias("text"))
    return in_small_batches(rows).mapInArrow(lambda batches: _packed(batches, given, end, length), SCHEMA)
