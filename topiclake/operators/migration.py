"""Moving a log to a new store, with the consumer groups that read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.groups import GROUP_PARTITION, OFFSET_CHUNK, latest_commits
from topiclake.operators.ordered import count_below, number_rows
from topiclake.operators.profile import deduplicated
from topiclake.schemas import COMMIT_DDL, ENVELOPE_COLUMNS


def migrate_log(log: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Write the log without retried copies below ``root`` and translate every group's position.

    In each topic partition the kept records are numbered 0, 1, 2, ... in their old order.
    ``root``/records holds them, each with the offset it had (old_offset): the map between both
    logs. ``root``/commits holds the groups' new positions, one commit each, from which a group
    reads exactly the kept records that it had not read. A position of -1 stays. Returns
    (group_id, topic, partition, old_position, new_position).
    """
    spark, place = log.sparkSession, ["topic", "partition"]
    numbered = number_rows(deduplicated(log).withColumnRenamed("offset", "old_offset"), ["old_offset"], place,
                           out="offset", chunk=F.floor(F.col("old_offset") / OFFSET_CHUNK))
    records = f"{root}/records"
    numbered.select(*ENVELOPE_COLUMNS, "old_offset").write.partitionBy(*place).parquet(records)
    kept = spark.read.schema("old_offset bigint, topic string, partition int").parquet(records)
    old = latest_commits(commits).select(*GROUP_PARTITION, F.col("position").alias("old_position"))
    moved = count_below(kept, old, place, "old_offset", "old_position", OFFSET_CHUNK, "below")
    moved = moved.select(*GROUP_PARTITION, "old_position",
                         F.when(F.col("old_position") < 0, F.col("old_position")).otherwise(F.col("below")).alias("new_position"))
    positions = f"{root}/commits"
    (moved.select(*GROUP_PARTITION, F.col("new_position").alias("next_offset"),
                  F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("committed_at"),
                  F.lit(None).cast("string").alias("member_id"), "old_position").write.parquet(positions))
    return (spark.read.schema(f"{COMMIT_DDL}, old_position bigint").parquet(positions)
            .select(*GROUP_PARTITION, "old_position", F.col("next_offset").alias("new_position")))
