"""Publishing rows as records of a topic, with delivery receipts.

Placement: keyed records by a hash of the key bytes (CRC-32 as librdkafka,
or murmur2 as the Java client); keyless records by a caller's column or a
hash of the order columns.  Offsets continue after the store's end offset
in each partition, numbered in the caller's order by chunked counting, so
no task holds a whole partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.functions.hashing import crc32_partition, murmur2_partition
from topiclake.operators.ordered import number_rows
from topiclake.schemas import ENVELOPE_DDL
from topiclake.sources.store import TopicStore


def placement(key: Column, partitions: int, partitioner: str, keyless: Column) -> Column:
    if partitioner == "crc32":
        keyed = crc32_partition(key, partitions)
    elif partitioner == "murmur2":
        keyed = murmur2_partition(key, partitions)
    else:
        raise ValueError(f"unknown partitioner {partitioner!r}")
    return F.when(key.isNotNull(), keyed).otherwise(keyless).cast("int")


def publish(store: TopicStore, rows: DataFrame, topic: str, partitions: int,
            order_cols: Sequence[str], value: Column, key: Column | None = None,
            timestamp: Column | None = None, partitioner: str = "crc32",
            keyless: Column | None = None, receipt_cols: Sequence[str] = (),
            chunk: Column | None = None) -> DataFrame:
    """Append ``rows`` to ``topic`` in ``store`` and return delivery receipts.

    ``order_cols`` must order the rows totally; it fixes offsets within each
    partition.  Receipts hold ``receipt_cols`` plus topic, partition and
    offset.  They are stored with the records, in one write, and read back
    from there.
    """
    order_cols = list(order_cols)
    receipt_cols = list(dict.fromkeys(list(receipt_cols) + order_cols))
    key = key if key is not None else F.lit(None).cast("binary")
    if keyless is None:
        keyless = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(partitions))
    if timestamp is None:
        timestamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    staged = rows.select(*[F.col(c) for c in receipt_cols],
                         key.cast("binary").alias("key"), value.cast("binary").alias("value"),
                         timestamp.cast("timestamp").alias("timestamp"))
    staged = staged.withColumn("partition", placement(F.col("key"), partitions, partitioner, keyless))
    # Rows equal in the order columns are ordered by a hash of the whole row,
    # so that a task that runs again numbers them alike.
    staged = staged.withColumn("_tie", F.xxhash64(*[F.col(c) for c in staged.columns]))
    order_cols = order_cols + ["_tie"]
    ends = store.end_offsets(topic)
    start = F.lit(0).cast("bigint")
    if ends:
        lookup = F.create_map(*[x for p, e in sorted(ends.items()) for x in (F.lit(p), F.lit(e))])
        start = F.coalesce(F.element_at(lookup, F.col("partition")), F.lit(0)).cast("bigint")
    numbered = number_rows(staged, order_cols, ["partition"], out="offset", chunk=chunk, start=start)
    names = {c: f"receipt_{c}" for c in receipt_cols}
    numbered = numbered.withColumn("topic", F.lit(topic)).withColumnsRenamed(names)
    store.append(numbered, list(names.values()))
    new = F.col("offset") >= start
    kinds = ", ".join(f"`{names[c]}` {staged.schema[c].dataType.simpleString()}" for c in receipt_cols)
    stored = rows.sparkSession.read.schema(f"{ENVELOPE_DDL}, {kinds}").parquet(store.records_path)
    return stored.where((F.col("topic") == topic) & new).select(
        *[F.col(name).alias(c) for c, name in names.items()], "topic", "partition", "offset")


def undelivered(receipts: DataFrame, store: TopicStore, topic: str) -> DataFrame:
    """Receipts whose record is not in the store."""
    stored = store.read(topic).select("partition", "offset")
    return receipts.join(stored, ["partition", "offset"], "left_anti")
