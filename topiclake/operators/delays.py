"""How long records wait until a consumer group has committed past them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.groups import GROUP_PARTITION
from topiclake.operators.ordered import running_max_before

BLOCK = 256


def commit_steps(commits: DataFrame) -> DataFrame:
    """The offsets that each commit was the first to cover, per group partition.

    Sorted by time, commits form a staircase: only those that pass all earlier ones cover new
    offsets, from_offset up to but not including to_offset. Rewinds and repeated commits add no
    step, and what lies below a group's first commit belongs to none.
    """
    known = commits.where("next_offset >= 0").select(*GROUP_PARTITION, "next_offset", "committed_at").distinct()
    day = F.floor(F.unix_seconds("committed_at") / 86400)
    passed = running_max_before(known, GROUP_PARTITION, ["committed_at", "next_offset"], day, "next_offset", "from_offset")
    return passed.where("next_offset > from_offset").select(
        *GROUP_PARTITION, "from_offset", F.col("next_offset").alias("to_offset"), "committed_at")


def consume_delay(log: DataFrame, commits: DataFrame, block: int = BLOCK) -> DataFrame:
    """Records consumed, mean and greatest delay per group partition and hour of the record's time.

    A step of the staircase meets the log by blocks of ``block`` offsets. Blocks that it covers
    whole bring their hourly totals, which all groups share; only the blocks at its two ends are
    met record by record, so work does not grow with groups times records.
    """
    hour, at = F.date_trunc("hour", "timestamp"), F.unix_micros("timestamp")
    records = log.select("topic", "partition", "offset", F.floor(F.col("offset") / block).alias("block"),
                         hour.alias("window_start"), at.alias("at"))
    place = ["topic", "partition", "block"]
    totals = records.groupBy(*place, "window_start").agg(
        F.count("*").alias("n"), F.sum("at").alias("total"), F.min("at").alias("first"))
    steps = commit_steps(commits).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("from_offset") / block), F.floor((F.col("to_offset") - 1) / block))))
    whole = (F.col("from_offset") <= F.col("block") * block) & (F.col("to_offset") >= (F.col("block") + 1) * block)
    sums = [*GROUP_PARTITION, "committed_at", "window_start", "n", "total", "first"]
    inside = steps.where(whole).join(totals, place).select(*sums)
    edges = (steps.where(~whole).join(records, place).where("offset >= from_offset and offset < to_offset")
             .select(*GROUP_PARTITION, "committed_at", "window_start", F.lit(1).cast("bigint").alias("n"),
                     F.col("at").alias("total"), F.col("at").alias("first")))
    committed = F.unix_micros("committed_at")
    waited = F.sum((committed * F.col("n") - F.col("total")).cast("decimal(38,0)"))
    return (inside.unionByName(edges).groupBy(*GROUP_PARTITION, "window_start")
            .agg(F.sum("n").alias("consumed"), waited.alias("waited"), F.max(committed - F.col("first")).alias("longest"))
            .select(*GROUP_PARTITION, "window_start", "consumed",
                    (F.col("waited").cast("double") / F.col("consumed") / 1e6).alias("mean_delay_s"),
                    (F.col("longest") / 1e6).alias("max_delay_s")))


# Reference SQL (DuckDB dialect) for the delays; the tests compare.
CONSUME_DELAY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", next_offset, committed_at FROM group_commits WHERE next_offset <> -1),
s AS (SELECT group_id, topic, "partition", arg_min(next_offset, (committed_at, next_offset)) AS start FROM c GROUP BY ALL),
r AS (SELECT s.group_id, t.topic, t."partition", t."offset", t.timestamp,
             (SELECT min(committed_at) FROM c WHERE c.group_id = s.group_id AND c.topic = t.topic
                AND c."partition" = t."partition" AND c.next_offset > t."offset") AS consumed_at
      FROM topic_log t JOIN s ON s.topic = t.topic AND s."partition" = t."partition" AND t."offset" >= s.start)
SELECT group_id, topic, "partition", date_trunc('hour', timestamp) AS window_start, count(*) AS consumed,
       sum(epoch_us(consumed_at) - epoch_us(timestamp))::DOUBLE / count(*) / 1e6 AS mean_delay_s,
       max((epoch_us(consumed_at) - epoch_us(timestamp)) / 1e6) AS max_delay_s
FROM r WHERE consumed_at IS NOT NULL GROUP BY ALL
"""
