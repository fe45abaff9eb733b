"""Shards of near equal size from a fixed number of virtual slots.

Records are hashed into thousands of slots once and for all. A small versioned table says
which shard holds each slot. Rebalancing edits that table; only records of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 16_384


def slotted(documents: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """(key, size, text_crc32, virtual_slot) of every document; a null text has no bytes."""
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return (documents.select(key, (F.octet_length(raw) + 1).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(slots)).cast("int")))


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use: at most one entry for each of the fixed slots."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    return {slot: (size, count) for slot, size, count in rows}


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
                 tolerance: float = 0.001) -> dict[int, int]:
    """The shard of each slot, so that shards hold near equal bytes.

    A slot of ``current`` stays where it is unless its shard holds more than its share by
    ``tolerance`` or no longer exists. New and moved slots go, largest first, to the emptiest
    shard (ties: the lowest number).
    """
    placed = {s: k for s, k in (current or {}).items() if s in sizes and k < shards}
    load = [0] * shards
    for s, k in placed.items():
        load[k] += sizes[s]
    share = sum(sizes.values()) / shards
    for s in sorted(placed, key=lambda s: (-sizes[s], s)):
        if load[placed[s]] > share * (1 + tolerance) and load[placed[s]] - sizes[s] >= share * (1 - tolerance):
            load[placed.pop(s)] -= sizes[s]
    free = [(n, k) for k, n in enumerate(load)]
    heapq.heapify(free)
    for s in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        n, k = heapq.heappop(free)
        placed[s] = k
        heapq.heappush(free, (n + sizes[s], k))
    return placed


def save_slot_map(spark: SparkSession, shard_of: dict[int, int], path: str, version: int) -> None:
    """Write one version of the slot map; a version that exists is an error, never overwritten."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """A version of the slot map, the latest by default, with its number."""
    rows = spark.read.parquet(path)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    return version, {r[0]: r[1] for r in rows.where(F.col("version") == version).select("virtual_slot", "shard").collect()}


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    current: dict[int, int] | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Returns (key, size, text_crc32, virtual_slot, shard, place): place numbers the rows of a
    shard 0, 1, 2, ... by slot, key and text checksum. Rows that are equal in key and text
    share a slot and are numbered one after the other. An empty table gives no rows.
    ``current`` is the slot map to start from, so that few records move.
    """
    records = slotted(documents, key, text)
    sizes = slot_sizes(records)
    shard_of = assign_slots({s: n for s, (n, _) in sizes.items()}, shards, current)
    base, rows = [0] * shards, []
    for s in sorted(shard_of):
        rows.append((s, shard_of[s], base[shard_of[s]]))
        base[shard_of[s]] += sizes[s][1]
    # One row for each slot at most, whatever the size of the input.
    places = F.broadcast(documents.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, _base bigint"))
    within = Window.partitionBy("virtual_slot").orderBy(key, "text_crc32")
    return (records.join(places, "virtual_slot")
            .withColumn("place", F.row_number().over(within) - 1 + F.col("_base"))
            .select(key, "size", "text_crc32", "virtual_slot", "shard", "place"))
