"""A consumer group that runs as a stream and commits its positions while it runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators import groups as G
from topiclake.schemas import COMMIT_DDL
from topiclake.sources.tables import path_exists
from topiclake.streaming.consume import run_available

READ_DDL = "topic string, partition int, offset bigint"


def run_group(records: DataFrame, log: DataFrame, history: DataFrame, group: str, topic: str, root: str,
              steps: int = 4) -> DataFrame:
    """Read ``topic`` as ``group`` from its committed positions on, and commit along the way.

    ``records`` is the log as a stream, ``log`` the same as a table, ``history`` all commits so
    far; it is not changed. Each micro-batch is read in ``steps`` stretches of offsets. Once a
    stretch is written to ``root``/read, its end is committed to ``root``/commits, later than all
    commits before; so a commit never covers a record that is not processed. After a stop, a
    batch goes on with the first stretch that is not committed. Returns (partition, start_offset,
    position, consumed) for every partition of the topic in the log.
    """
    spark, commits, starts = log.sparkSession, f"{root}/commits", f"{root}/starts"
    if not path_exists(spark, f"{starts}/_SUCCESS"):
        known = G.partition_bounds(log, topic).select("partition")
        (G.start_positions(log, history, group, topic).join(known, "partition")
         .select("partition", "start_offset").write.mode("overwrite").parquet(starts))
    start = {r.partition: r.start_offset for r in spark.read.schema("partition int, start_offset bigint").parquet(starts).collect()}

    def all_commits() -> DataFrame:
        if not path_exists(spark, commits):
            return history
        return history.unionByName(spark.read.schema(f"{COMMIT_DDL}, batch bigint, step int").parquet(commits).drop("batch", "step"))

    def own(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("group_id") == group) & (F.col("topic") == topic))

    def consume(batch: DataFrame, batch_id: int) -> None:
        # Partitions that appear after the start are read from their beginning.
        new = ~F.col("partition").isin(list(start)) if start else F.lit(True)
        unread = batch.where((F.col("topic") == topic) & (new | G.at_or_after((topic, p, o) for p, o in start.items())))
        ends = {r.partition: (r.low, r.high) for r in unread.groupBy("partition").agg(
            F.min("offset").alias("low"), (F.max("offset") + 1).alias("high")).collect()}
        latest = max((r.last for r in own(all_commits()).groupBy("partition").agg(
            F.unix_micros(F.max("committed_at")).alias("last")).collect()), default=0)
        for step in range(steps if ends else 0):
            done = f"{commits}/batch={batch_id}/step={step}"
            if path_exists(spark, f"{done}/_SUCCESS"):
                continue
            cuts = {p: (low + (high - low) * step // steps, low + (high - low) * (step + 1) // steps) for p, (low, high) in ends.items()}
            stretch = G.at_or_after((topic, p, a) for p, (a, _) in cuts.items()) & ~G.at_or_after((topic, p, b) for p, (_, b) in cuts.items())
            unread.where(stretch).select("topic", "partition", "offset").write.mode("overwrite").parquet(
                f"{root}/read/batch={batch_id}/step={step}")
            now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6)
            latest = max(now, latest + 1)
            rows = [(group, topic, p, b, latest) for p, (a, b) in cuts.items() if b > a]
            (spark.createDataFrame(rows, "group_id string, topic string, partition int, next_offset bigint, at bigint")
             .select("group_id", "topic", "partition", "next_offset", F.timestamp_micros("at").alias("committed_at"),
                     F.lit(None).cast("string").alias("member_id"))
             .coalesce(1).write.mode("overwrite").parquet(done))

    run_available(records.writeStream.foreachBatch(consume), f"{root}/checkpoint")
    read = (spark.read.schema(f"{READ_DDL}, batch bigint, step int").parquet(f"{root}/read") if path_exists(spark, f"{root}/read")
            else spark.createDataFrame([], READ_DDL))
    position = G.latest_commits(own(all_commits())).select("partition", "position")
    return (G.partition_bounds(log, topic).select("partition", "first_offset")
            .join(spark.read.schema("partition int, start_offset bigint").parquet(starts), "partition", "left")
            .join(position, "partition", "left").join(read.groupBy("partition").agg(F.count("*").alias("consumed")), "partition", "left")
            .select("partition", F.coalesce("start_offset", "first_offset").alias("start_offset"), "position",
                    F.coalesce("consumed", F.lit(0)).cast("bigint").alias("consumed")))
