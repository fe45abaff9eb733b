"""Spreading a topic over another number of partitions, with the groups that read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.hashing import crc32_partition
from topiclake.operators.groups import latest_commits
from topiclake.operators.ordered import count_below, number_rows, running_max_before
from topiclake.operators.profile import OFFSET_CHUNK
from topiclake.sources.store import TopicStore

PAIR = ["old_partition", "partition"]


def repartition_topic(log: DataFrame, commits: DataFrame, topic: str, partitions: int, root: str) -> DataFrame:
    """Write ``topic`` anew below ``root`` with ``partitions`` partitions and hand its groups over.

    A record goes to the partition of its key's CRC-32, one without a key to its old partition
    modulo ``partitions``. Records that share an old partition keep their order, so those of a key
    do; between old partitions the greatest timestamp so far decides. Returns (old_partition,
    old_offset, partition, offset), one row per record.

    ``root``/commits holds where each group goes on: at the first record that it has not read, or
    behind the last one. It skips none, but may read some again; ``root``/reread counts them.
    """
    spark = log.sparkSession
    chunk = F.floor(F.col("offset") / OFFSET_CHUNK)
    ranked = running_max_before(log.where(F.col("topic") == topic), ["partition"], ["offset"], chunk, "timestamp", "rank")
    placed = ranked.select(
        "key", "value", "topic", "timestamp", F.greatest("rank", "timestamp").alias("rank"),
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        F.when(F.col("key").isNotNull(), crc32_partition("key", partitions)).otherwise(F.col("partition") % partitions).alias("partition"))
    # ``nth`` numbers what one old partition gives to one new partition.
    placed = number_rows(placed, ["old_offset"], PAIR, out="nth", chunk=F.floor(F.col("old_offset") / OFFSET_CHUNK))
    store = TopicStore(spark, root)
    store.append(number_rows(placed, ["rank", "old_partition", "old_offset"], ["partition"], out="offset"), ["old_partition", "old_offset", "nth"])
    moved = spark.read.schema("old_partition int, old_offset bigint, nth bigint, topic string, partition int, offset bigint").parquet(store.records_path)

    # Every group is asked about every pair of old and new partitions: how much it has read there.
    # There are as many pairs as partitions allow, however long the log is.
    pairs = moved.groupBy("topic", *PAIR).agg(F.count("*").alias("held"))
    latest = latest_commits(commits.where(F.col("topic") == topic))
    asked = (latest.select("topic", "group_id").distinct().join(F.broadcast(pairs), "topic")
             .join(latest.select("group_id", F.col("partition").alias("old_partition"), "position"), ["group_id", "old_partition"], "left")
             .withColumn("position", F.greatest("position", F.lit(0))))
    read = count_below(moved, asked, PAIR, "old_offset", "position", OFFSET_CHUNK, "nth")
    ends = pairs.groupBy("partition").agg(F.sum("held").alias("end"))
    found = (read.join(moved.select(*PAIR, "nth", "offset"), [*PAIR, "nth"], "left").groupBy("group_id", "partition")
             .agg(F.min("offset").alias("next"), F.sum("nth").alias("read")).join(ends, "partition")
             .select("group_id", F.lit(topic).alias("topic"), "partition", F.coalesce("next", "end").alias("next_offset"),
                     F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("committed_at"),
                     F.lit(None).cast("string").alias("member_id"), (F.col("read") - F.coalesce("next", "end")).alias("again")))
    found.write.parquet(f"{root}/commits")
    (spark.read.schema("group_id string, again bigint").parquet(f"{root}/commits")
     .groupBy("group_id").agg(F.sum("again").alias("records")).write.parquet(f"{root}/reread"))
    return moved.select("old_partition", "old_offset", "partition", "offset")
