"""Publishing from a stream: every micro-batch is stored once, with offsets that a repeat keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.ordered import number_rows
from topiclake.plans.services import judged_requests
from topiclake.schemas import ENVELOPE_DDL
from topiclake.sources.tables import path_exists
from topiclake.streaming.consume import run_available

MANIFEST_DDL = "ends map<int,bigint>, batch bigint"


class StreamedTopic:
    """A topic below ``root`` that a stream fills batch by batch.

    The records of a batch lie in a folder of their own. Once they are complete, a manifest entry
    names the batch and where each partition then ends. Only batches in the manifest are read and
    numbering goes on from the entry before. A batch that was stopped on the way is written again
    at the same offsets, and one that the manifest holds is not written again. ``extra`` columns
    (DDL) are stored beside the record.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, extra: str = ""):
        self.spark, self.root, self.topic = spark, root.rstrip("/"), topic
        self.ddl = ", ".join(filter(None, [ENVELOPE_DDL, extra]))

    def manifest(self) -> DataFrame:
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST_DDL)
        return self.spark.read.schema(MANIFEST_DDL).parquet(path)

    def holds(self, batch_id: int) -> bool:
        return not self.manifest().where(F.col("batch") == batch_id).isEmpty()

    def add(self, batch_id: int, records: DataFrame, order: list[str]) -> None:
        """Store ``records`` (key, value, partition, timestamp, extra columns) in the given total order."""
        before = self.manifest().where(F.col("batch") < batch_id).orderBy(F.desc("batch")).first()
        ends = dict(before.ends) if before else {}
        known = F.create_map(*[F.lit(x) for pair in sorted(ends.items()) for x in pair]) if ends else None
        start = F.coalesce(F.element_at(known, F.col("partition")), F.lit(0)) if ends else F.lit(0)
        numbered = number_rows(records.withColumn("topic", F.lit(self.topic)), order, ["partition"], out="offset", start=start)
        path = f"{self.root}/records/batch={batch_id}"
        names = [f.split()[0] for f in self.ddl.split(", ")]
        numbered.select(*names).write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(self.ddl).parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        self.enter(batch_id, ends | {r.partition: r.end for r in stored.collect()})

    def enter(self, batch_id: int, ends: dict[int, int]) -> None:
        """Declare a batch complete; the entry is one file, which appears as a whole or not at all."""
        entry = self.spark.createDataFrame([(ends,)], "ends map<int,bigint>").coalesce(1)
        entry.write.mode("overwrite").parquet(f"{self.root}/manifest/batch={batch_id}")

    def read(self) -> DataFrame:
        """All records of complete batches, with their extra columns."""
        path, last = f"{self.root}/records", self.manifest().agg(F.max("batch")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], self.ddl)
        return (self.spark.read.schema(f"{self.ddl}, batch bigint").parquet(path)
                .where(F.col("batch") <= last).drop("batch"))


def publish_orders(requests: DataFrame, root: str, checkpoint: str) -> StreamedTopic:
    """Publish accepted order requests to the topic 'orders' below ``root`` as they arrive.

    Rejected ones go to ``root``/rejected with the reason. Within a batch, requests are stored in
    the order in which they were received.
    """
    topic = StreamedTopic(requests.sparkSession, root, "orders", "request_id bigint")

    def add(batch: DataFrame, batch_id: int) -> None:
        if topic.holds(batch_id):
            return
        judged = judged_requests(batch).persist()
        judged.where("not accepted").select("request_id", "reason").write.mode("overwrite").parquet(
            f"{topic.root}/rejected/batch={batch_id}")
        topic.add(batch_id, judged.where("accepted").select(
            "request_id", F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"),
            F.lit(0).alias("partition"), F.col("received_at").cast("timestamp").alias("timestamp")), ["timestamp", "request_id"])
        judged.unpersist()
    run_available(requests.writeStream.foreachBatch(add), checkpoint)
    return topic
