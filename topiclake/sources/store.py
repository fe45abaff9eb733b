"""Topic stores: Parquet folders laid out by topic and partition.

A store may sit on top of an existing log (``base``), so appending never
copies what is already stored: new records go to the store's own folder and
reads return the union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.schemas import ENVELOPE, ENVELOPE_COLUMNS
from topiclake.sources.tables import path_exists


class TopicStore:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 compression: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.select(*ENVELOPE_COLUMNS) if base is not None else None
        self.compression = compression

    @property
    def records_path(self) -> str:
        return f"{self.root}/records"

    def written(self) -> DataFrame | None:
        if not path_exists(self.spark, self.records_path):
            return None
        return (self.spark.read.schema(ENVELOPE).parquet(self.records_path)
                .select(*ENVELOPE_COLUMNS))

    def read(self, topic: str | None = None) -> DataFrame:
        """All records of the store (optionally of one topic)."""
        parts = [p for p in (self.base, self.written()) if p is not None]
        if not parts:
            df = self.spark.createDataFrame([], ENVELOPE)
        else:
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p)
        return df.where(F.col("topic") == topic) if topic is not None else df

    def end_offsets(self, topic: str) -> dict[int, int]:
        """End offset (greatest offset + 1) per partition of ``topic``.

        One row per partition reaches the driver, so numbering for an append
        is fixed before the write and repeatable on task retries.
        """
        rows = (self.read(topic).groupBy("partition")
                .agg((F.max("offset") + 1).alias("end")).collect())
        return {int(r["partition"]): int(r["end"]) for r in rows}

    def append(self, records: DataFrame, extra: Sequence[str] = ()) -> None:
        """Append envelope rows, laid out by topic and partition.

        ``extra`` columns are stored in the same files; readers of the log do not see them.
        """
        w = records.select(*ENVELOPE_COLUMNS, *extra).write.mode("append").partitionBy("topic", "partition")
        if self.compression:
            w = w.option("compression", self.compression)
        w.parquet(self.records_path)
