"""Structured Streaming jobs over landed topic records and metric scrapes.

Records land as Parquet files in a folder (laid out by topic and partition);
each job reads it with ``readStream``, keeps its progress in a checkpoint
folder and writes through a sink that tolerates a replayed micro-batch:
either Spark's file sink, whose log commits each batch once, or
``foreachBatch`` writing each batch to a folder named by its batch id.
Jobs run with ``availableNow`` so a run processes what has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topiclake.operators import groups as G
from topiclake.operators import metrics as M
from topiclake.operators.messages import classify
from topiclake.schemas import COMMIT_DDL, ENVELOPE, ENVELOPE_COLUMNS, TOPIC_SCHEMAS
from topiclake.sources.tables import path_exists

SCRAPE_DDL = "job string, instance string, ts timestamp, body string"


def read_records(spark: SparkSession, landing: str, topic: str | None = None) -> DataFrame:
    """Records that land in a folder, as a stream, optionally of one topic."""
    df = spark.readStream.schema(ENVELOPE).parquet(landing).select(*ENVELOPE_COLUMNS)
    return df.where(F.col("topic") == topic) if topic is not None else df


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process what has arrived since the progress kept in ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch to ``path/batch=<id>``.

    A replayed batch overwrites its own folder, so output stays exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """What a stream's batches have written to ``path``; nothing before the first one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(f"{ddl}, batch bigint").parquet(path).drop("batch")


def deliver_in_order(stream: DataFrame, sink: str, checkpoint: str, run: int | None = None) -> None:
    """Hand each micro-batch to the sink sorted by offset within each partition.

    The batch is cut into ranges of topic, partition and offset, one file each, in ascending
    order. A micro-batch holds all that has landed, so batches ascend as the log does.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        place = ["topic", "partition", "offset"]
        out = batch.repartitionByRange(*place).sortWithinPartitions(*place)
        return out.withColumn("run", F.lit(run).cast("int")) if run is not None else out
    run_available(stream.writeStream.foreachBatch(_batch_writer(sink, prepare)), checkpoint)


def archive(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Copy records into a table laid out by topic and UTC day (file sink, exactly once)."""
    run_available(stream.withColumn("day", F.to_date("timestamp")).writeStream.format("parquet")
                  .partitionBy("topic", "day").option("path", table), checkpoint)


def running_totals(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Per-topic record counts kept in streaming state; each batch writes the totals."""
    counts = stream.groupBy("topic").agg(F.count(F.lit(1)).alias("records"),
                                         F.count("value").alias("with_value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_totals(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The totals written by the last micro-batch."""
    df = spark.read.schema(f"{ddl}, batch bigint").parquet(table)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == last).drop("batch")


def dedupe(stream: DataFrame, table: str, checkpoint: str, delay: str) -> None:
    """Drop retried copies; state for a copy group ends when the watermark passes it."""
    kept = (stream.withWatermark("timestamp", delay)
            .dropDuplicates(["topic", "partition", "key", "value", "timestamp"]))
    run_available(kept.writeStream.format("parquet").option("path", table), checkpoint)


def hourly_throughput(stream: DataFrame, table: str, checkpoint: str, delay: str) -> None:
    """Records per topic and event-time hour, each window written once when final."""
    counts = (stream.withWatermark("timestamp", delay)
              .groupBy(F.window("timestamp", "1 hour").alias("w"), "topic")
              .agg(F.count(F.lit(1)).alias("records"))
              .select("topic", F.col("w.start").alias("window_start"), "records"))
    run_available(counts.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


def quarantine(stream: DataFrame, good: str, bad: str, checkpoint: str) -> None:
    """Split JSON-topic records into good and quarantined sinks by error class."""
    classed = classify(stream, TOPIC_SCHEMAS)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        b.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{good}/batch={batch_id}")
        b.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{bad}/batch={batch_id}")
        b.unpersist()
    run_available(classed.writeStream.foreachBatch(write), checkpoint)


def read_scrapes(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(SCRAPE_DDL).parquet(landing)


DOWNSAMPLED_DDL = ("job string, instance string, name string, labels map<string,string>, window_start timestamp, "
                   "ts timestamp, value double")


def metrics_downsample(scrapes: DataFrame, table: str, checkpoint: str, delay: str,
                       interval_seconds: int = 30) -> None:
    """Last value per series and interval, each window written once the watermark closes it."""
    smp = M.series_key(M.samples(scrapes)).withWatermark("ts", delay)
    last = (smp.groupBy(F.window("ts", f"{interval_seconds} seconds").alias("w"), *M.SERIES)
            .agg(F.max(F.struct("ts", "value")).alias("_last"))
            .select("job", "instance", "name", F.map_from_entries("_lk").alias("labels"),
                    F.col("w.start").alias("window_start"), F.col("_last.ts").alias("ts"),
                    F.col("_last.value").alias("value")))
    run_available(last.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


ENRICHED_DDL = ("partition int, offset bigint, product_id string, user_id string, quantity bigint, product_name string, "
                "price double, user_name string, total decimal(18,2)")


def enrich_orders(stream: DataFrame, snapshots: DataFrame, table: str, checkpoint: str, until) -> None:
    """Shop orders joined, as they arrive, to the catalog version of their time."""
    from topiclake.plans.services import ENRICHED, catalog_lookups, enrich_with, shop_order_rows
    out = enrich_with(shop_order_rows(stream), catalog_lookups(snapshots, until)).select(*ENRICHED)
    run_available(out.writeStream.format("parquet").option("path", table), checkpoint)


def track_lag(commits: DataFrame, log: DataFrame, state: str, checkpoint: str) -> None:
    """Keep every group partition's latest position and its lag, as commits arrive.

    The stored log is indexed once (``groups.offset_index``). Each micro-batch merges its commits
    into the latest ones of the batch before and looks their lag up in the index, so that it
    rescans neither the log nor earlier commits. A repeated batch writes the same again.
    """
    spark = commits.sparkSession
    index_path, latest_path = f"{state}/offset_index", f"{state}/latest"
    if not path_exists(spark, f"{index_path}/_SUCCESS"):
        G.offset_index(log).write.mode("overwrite").parquet(index_path)
    index = spark.read.parquet(index_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = batch
        if path_exists(spark, latest_path):
            before = spark.read.schema(f"{COMMIT_DDL}, batch bigint").parquet(latest_path).where(F.col("batch") < batch_id)
            last = before.agg(F.max("batch")).first()[0]
            known = batch.unionByName(before.where(F.col("batch") == F.lit(last).cast("bigint")).drop("batch"))
        latest = G.latest_commits(known).select(*G.GROUP_PARTITION, F.col("position").alias("next_offset"),
                                                F.col("last_commit_at").alias("committed_at"), "member_id")
        path = f"{latest_path}/batch={batch_id}"
        latest.write.mode("overwrite").parquet(path)
        positions = spark.read.schema(COMMIT_DDL).parquet(path).select(*G.GROUP_PARTITION, F.col("next_offset").alias("position"))
        G.lag_from_index(positions, index).write.mode("overwrite").parquet(f"{state}/lag/batch={batch_id}")
    run_available(commits.writeStream.foreachBatch(merge), checkpoint)
