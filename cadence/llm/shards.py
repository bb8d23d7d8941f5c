"""Balanced shards through a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small map says which shard
holds each slot. Only the map knows the shards, so moving data means editing
map rows, and a record's slot never changes. The map is stored in versions;
readers of an older version keep finding their records.

The map is planned from one row of totals per slot and lane. Their number is
fixed, whatever the number of records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.common import stored

SLOTS = 4096
LANES = 8  # parts of a slot that are numbered on their own, so that one large slot is no single task

MAP_SCHEMA = "slot int, shard int, version int"


def measured(docs: DataFrame, id_column: str, text_column: str, slots: int = SLOTS) -> DataFrame:
    """``id, size, text_crc32, slot, lane`` of every row; size is the text's UTF-8 bytes and one more."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Rows without an id are told apart by their text, so that they do not share a slot.
    key = F.xxhash64(F.col(id_column), F.when(F.col(id_column).isNull(), text))
    return docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("slot"),
        F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int").alias("lane"),
    )


def assign(bytes_by_slot: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots go first, each to the shard with the fewest bytes. Empty slots are dealt out evenly."""
    heap = [(0, 0, shard) for shard in range(shards)]
    found = {}
    for slot, size in sorted(bytes_by_slot.items(), key=lambda x: (-x[1], x[0])):
        held, count, shard = heapq.heappop(heap)
        found[slot] = shard
        heapq.heappush(heap, (held + size, count + 1, shard))
    return found


def rebalance(current: dict[int, int], bytes_by_slot: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for a new number of shards or new sizes, moving few slots.

    Slots of shards that no longer exist move first. Then slots leave shards
    that hold more than their share, as long as that brings two shards closer.
    """
    held, slots_of = [0] * shards, [[] for _ in range(shards)]
    edited, homeless = dict(current), []
    for slot, size in sorted(bytes_by_slot.items()):
        shard = current.get(slot, shards)
        if shard < shards:
            held[shard] += size
            slots_of[shard].append((size, slot))
        else:
            homeless.append((size, slot))
    for size, slot in sorted(homeless, reverse=True):
        shard = held.index(min(held))
        edited[slot] = shard
        held[shard] += size
        slots_of[shard].append((size, slot))
    while True:
        full, low = held.index(max(held)), held.index(min(held))
        gap = held[full] - held[low]
        size, slot = max(((s, k) for s, k in slots_of[full] if 0 < s <= gap / 2), default=(0, None))
        if slot is None:
            return edited
        slots_of[full].remove((size, slot))
        slots_of[low].append((size, slot))
        held[full] -= size
        held[low] += size
        edited[slot] = low


def save_map(spark: SparkSession, path: str, slot_map: dict[int, int], version: int) -> None:
    """Add one version of the map to the table at path; earlier versions stay."""
    rows = [(slot, shard) for slot, shard in sorted(slot_map.items())]
    df = spark.createDataFrame(rows, "slot int, shard int").coalesce(1)
    df.write.mode("error").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``slot, shard, version`` of one version of the map, the latest unless another is named."""
    every = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = every.agg(F.max("version")).first()[0] if version is None else version
    return every.where(F.col("version") == F.lit(version))


def slot_totals(records: DataFrame) -> DataFrame:
    """``slot, lane, rows, bytes``: a fixed number of rows, summed before the shuffle."""
    return records.groupBy("slot", "lane").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def sharded(docs: DataFrame, id_column: str, text_column: str, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Place every row in a shard so that all shards hold nearly the same bytes.

    Writes version 1 of the slot map to ``map_path`` and places rows by it.
    Returns ``id, size, text_crc32, slot, shard, place``; place numbers the rows
    of a shard from 0 without gaps. NULL texts count as empty, rows with NULL ids
    are spread by their texts, repeated rows each have a place. An empty table gives no rows.
    """
    spark = docs.sparkSession
    records = stored(measured(docs, id_column, text_column, slots), "shard-records")
    totals = sorted(tuple(r) for r in slot_totals(records).collect())  # at most slots x LANES rows
    sizes = dict.fromkeys(range(slots), 0)
    for slot, _, _, size in totals:
        sizes[slot] += size
    save_map(spark, map_path, assign(sizes, shards), 1)
    shard_of = {r["slot"]: r["shard"] for r in load_map(spark, map_path).collect()}
    first, used = [], [0] * shards
    for slot, lane, rows, _ in totals:
        first.append((slot, lane, shard_of[slot], used[shard_of[slot]]))
        used[shard_of[slot]] += rows
    starts = F.broadcast(spark.createDataFrame(first, "slot int, lane int, shard int, first bigint"))
    order = Window.partitionBy("slot", "lane").orderBy("id", "text_crc32", "size")
    return records.withColumn("n", F.row_number().over(order)).join(starts, ["slot", "lane"]).select(
        "id", "size", "text_crc32", "slot", "shard", (F.col("first") + F.col("n") - 1).alias("place"))


def placed(docs: DataFrame, id_column: str, text_column: str, map_path: str, version: int | None = None, slots: int = SLOTS) -> DataFrame:
    """Find the shard of every row by a stored map, the latest unless a version is named.

    Rows that the map was not planned for have a slot like all others, so new
    documents are placed without a new map. Returns ``id, size, text_crc32,
    slot, shard``; odd rows are treated as in ``sharded``.
    """
    slot_map = load_map(docs.sparkSession, map_path, version).select("slot", "shard")  # a row for each slot
    return measured(docs, id_column, text_column, slots).join(F.broadcast(slot_map), "slot").select("id", "size", "text_crc32", "slot", "shard")


def replanned(docs: DataFrame, id_column: str, text_column: str, shards: int, map_path: str, slots: int = SLOTS) -> int:
    """Add a version of a stored map for the documents there are now and so many shards; few slots move.

    Returns the new version.
    """
    spark = docs.sparkSession
    latest = load_map(spark, map_path).collect()  # a row for each slot
    sizes = dict.fromkeys((r["slot"] for r in latest), 0) | {
        r[0]: r[1] for r in measured(docs, id_column, text_column, slots).groupBy("slot").agg(F.sum("size")).collect()}
    version = latest[0]["version"] + 1
    save_map(spark, map_path, rebalance({r["slot"]: r["shard"] for r in latest}, sizes, shards), version)
    return version
