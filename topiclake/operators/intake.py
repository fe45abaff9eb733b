"""Publishing everything that landed in one write, with an account of every item."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.ordered import number_rows, range_chunks
from topiclake.sources.store import TopicStore
from topiclake.sources.tables import path_exists

ACCOUNT_DDL = "topic string, items bigint, left_out bigint, sent bigint, stored bigint, keyed bigint, run string"
CHUNKS = 4  # ranges of rows numbered by one core


def publish_landed(landed: DataFrame, topics: Sequence[str], root: str) -> DataFrame:
    """Fill a new log below ``root`` and return (topic, items, left_out, sent, stored, keyed).

    ``landed`` holds topic, partition, place (array of bigint, the order within a partition), key,
    value, timestamp, left_out and rejected. A row with ``left_out`` = 0 is a record; any other
    stands for so many items that are left out, and what its struct ``rejected`` holds, if not
    null, is kept. Items are counted while the records are written, in the tasks that write them;
    ``stored`` comes from the row counts of the stored files.

    Each run writes to a folder of its own. It counts only once the account names it, so a run
    that failed leaves nothing in the log, and a repeat after a complete one returns its account.
    """
    spark, account = landed.sparkSession, f"{root}/account"
    if not path_exists(spark, f"{account}/_SUCCESS"):
        run = f"run-{uuid.uuid4().hex[:12]}"
        landed.where("rejected is not null").select("topic", "rejected.*").write.parquet(f"{root}/{run}/rejected")
        rows = landed.drop("rejected").withColumns(
            {"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"), "kept": F.col("left_out") == 0,
             "first": F.col("place")[0]})
        # Rows of equal place are ordered by what they hold, so that a repeated task numbers them alike.
        rows = rows.withColumn("tie", F.xxhash64("key", "value"))
        chunk = range_chunks(rows, "first", CHUNKS * spark.sparkContext.defaultParallelism)
        numbered = number_rows(rows, ["place", "tie"], ["topic", "partition", "kept"], out="offset", chunk=chunk)
        counted, seen = [], Observation()
        for i, topic in enumerate(topics):
            record = (F.col("topic") == topic) & F.col("kept")
            counted += [F.count_if(record).alias(f"sent_{i}"), F.count_if(record & F.col("key").isNotNull()).alias(f"keyed_{i}"),
                        F.sum(F.when(F.col("topic") == topic, F.col("left_out"))).alias(f"left_out_{i}")]
        store = TopicStore(spark, f"{root}/{run}")
        store.append(numbered.observe(seen, *counted).where("kept"))
        stored = {r.topic: r["count"] for r in store.read().groupBy("topic").count().collect()}
        found = []
        for i, topic in enumerate(topics):
            sent, keyed, left_out = (seen.get[f"{name}_{i}"] or 0 for name in ("sent", "keyed", "left_out"))
            found.append((topic, sent + left_out, left_out, sent, stored.get(topic, 0), keyed, run))
        spark.createDataFrame(found, ACCOUNT_DDL).coalesce(1).write.mode("overwrite").parquet(account)
    return spark.read.schema(ACCOUNT_DDL).parquet(account).drop("run")


def landed_log(spark: SparkSession, root: str) -> DataFrame:
    """The records of the complete run below ``root``."""
    run = spark.read.schema(ACCOUNT_DDL).parquet(f"{root}/account").first().run
    return TopicStore(spark, f"{root}/{run}").read()
