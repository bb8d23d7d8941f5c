"""Token ids in files that give any single token without decoding a block.

Directly addressable codes: an id is cut into chunks of 8, 8 and 16 bits.
The first level holds the lowest chunk of every id and one bit that says
whether the id goes on; the next level holds the second chunk of those that
do, and so on. Counting the bits before a place gives the place on the next
level, and a directory of counts makes that a constant number of steps.

A token table is a Parquet folder. Each row is a segment: the ids of whole
documents as one code, with the documents' ids and ends. Segments follow the
order of document ids, so parts can be read on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tokens import encoder

CHUNKS = (8, 8, 16)
BLOCK = 512  # bits between two counts in the directory
SEGMENT = 1 << 18  # tokens after which a segment ends with its document

SCHEMA = "part int, segment int, start bigint, n_tokens bigint, docs array<bigint>, ends array<bigint>, code binary"


def encode(ids: np.ndarray) -> bytes:
    """The code of unsigned 32-bit ids."""
    out, rest = [], ids.astype(np.uint32)
    for level, width in enumerate(CHUNKS):
        out += [np.uint32(len(rest)).tobytes(), (rest & ((1 << width) - 1)).astype(f"<u{width // 8}").tobytes()]
        if level == len(CHUNKS) - 1:
            break
        rest = rest >> width
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK // 8)))
        counts = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
        out += [bits.tobytes(), (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes()]
        rest = rest[more]
    return b"".join(out)


class TokenCode:
    """Reads a code: ``code[i]`` for one id, ``code.all()`` for every id."""

    def __init__(self, code: bytes):
        self.levels, at = [], 0
        for level, width in enumerate(CHUNKS):
            n = int(np.frombuffer(code, "<u4", 1, at)[0])
            chunks = np.frombuffer(code, f"<u{width // 8}", n, at + 4)
            at += 4 + n * width // 8
            blocks = -(-n // BLOCK) if level < len(CHUNKS) - 1 else 0
            bits = np.frombuffer(code, np.uint8, blocks * BLOCK // 8, at)
            counts = np.frombuffer(code, "<u4", blocks, at + len(bits))
            at += len(bits) + 4 * blocks
            self.levels.append((width, chunks, bits, counts))

    def __len__(self) -> int:
        return len(self.levels[0][1])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for width, chunks, bits, counts in self.levels:
            value |= int(chunks[i]) << shift
            shift += width
            if not len(bits) or not bits[i // 8] >> (i % 8) & 1:
                return value
            block = i // BLOCK * (BLOCK // 8)
            before = int(np.bitwise_count(bits[block:i // 8]).sum()) + (int(bits[i // 8]) & ((1 << i % 8) - 1)).bit_count()
            i = int(counts[i // BLOCK]) + before
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(len(self), np.uint32)
        at, shift = np.arange(len(self)), 0
        for width, chunks, bits, _ in self.levels:
            ids[at] |= chunks.astype(np.uint32) << np.uint32(shift)
            shift += width
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] if len(bits) else at[:0]
        return ids


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("code", pa.binary())])
    part, segment, start = TaskContext.get().partitionId(), 0, 0
    tail = np.uint32(end).tobytes()
    docs, ids, n = [], [], 0

    def closed() -> pa.RecordBatch:
        ends = list(accumulate(len(x) // 4 for x in ids))
        row = [part, segment, start, n, docs, ends, encode(np.frombuffer(b"".join(ids), "<u4"))]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(keys), 1000):
            for key, found in zip(keys[at:], encoder(tokenizer.value).encode(texts.slice(at, 1000).to_pylist())):
                docs.append(key)
                ids.append(found + tail)
                n += len(found) // 4 + 1
                if n >= SEGMENT:
                    yield closed()
                    segment, start, docs, ids, n = segment + 1, start + n, [], [], 0
    if docs:
        yield closed()


def write_tokens(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, end: int, path: str) -> None:
    """Encode every text and write the ids to a new token table at path, in ascending order of document id.

    Args:
        tokenizer: the tokenizer's definition.
        end: the id that closes each document.

    NULL texts are empty: they hold the end id alone. Repeated rows are each written; NULL ids come first.
    """
    given = docs.sparkSession.sparkContext.broadcast(tokenizer)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text.alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(lambda batches: _segments(batches, given, end), SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` of every document of a token table.

    start counts the ids of all documents before it; ids holds little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(SCHEMA).parquet(path)
    totals = sorted(tuple(r) for r in table.groupBy("part").agg(F.sum("n_tokens")).collect())  # a row for each written part
    before = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = TokenCode(row["code"]).all().astype("<u4").tobytes()
                ends = row["ends"]
                starts = [0, *ends[:-1]]
                first = before[row["part"]] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), pa.array([first + a for a in starts], pa.int64()),
                     pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["id", "start", "n_tokens", "ids"])

    return table.select("part", "start", "docs", "ends", "code").mapInArrow(documents, "id bigint, start bigint, n_tokens bigint, ids binary")


def token_at(spark: SparkSession, path: str, part: int, segment: int, place: int) -> int:
    """One token id of a segment, read without decoding the others."""
    row = spark.read.schema(SCHEMA).parquet(path).where((F.col("part") == part) & (F.col("segment") == segment)).select("code").first()
    return TokenCode(row["code"])[place]
