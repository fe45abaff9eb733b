"""Reports over the stored topic log.

Each job takes the session and the folder holding the tables, and returns a
DataFrame.  Jobs that must keep an output write it under a new folder below
the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators import profile
from topiclake.operators.copies import range_digests, unequal_ranges
from topiclake.operators.jsonprofile import schema_profile
from topiclake.schemas import ENVELOPE, ENVELOPE_COLUMNS
from topiclake.session import job_dir
from topiclake.sources.tables import read_log

CODECS = ("none", "gzip", "snappy", "lz4", "zstd")


def message_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Records, records with a value, value bytes and keyed records per topic."""
    return profile.message_totals(read_log(spark, folder))


def topic_list(spark: SparkSession, folder: str) -> DataFrame:
    """The topics that hold at least one record."""
    return profile.topic_list(read_log(spark, folder))


def topic_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range, value bytes and time range."""
    return profile.topic_describe(read_log(spark, folder))


def record_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Position, time, key presence and key and value byte sizes per record."""
    return profile.record_metadata(read_log(spark, folder))


def text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and values decoded from bytes, with a flag for invalid UTF-8."""
    return profile.text_roundtrip(read_log(spark, folder))


def topic_dump(spark: SparkSession, folder: str, topic: str = "orders") -> DataFrame:
    """Every record of one topic as text, like a console consumer from the beginning."""
    return profile.topic_dump(read_log(spark, folder), topic)


def hot_keys_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten keys with most records per topic and their share of the topic."""
    return profile.hot_keys_topk(read_log(spark, folder), k)


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly records and bytes spread over each topic's partitions."""
    return profile.partition_skew(read_log(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per topic partition (exact for small counts)."""
    return profile.approx_distinct_keys(read_log(spark, folder))


def value_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile value size per topic."""
    return profile.value_size_quantiles(read_log(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least one percent of a topic's records."""
    return profile.approx_hot_keys(read_log(spark, folder))


def throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Records, value bytes and distinct keys per topic and hour of record time."""
    return profile.throughput_hourly(read_log(spark, folder))


def late_records(spark: SparkSession, folder: str, delay_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp lies behind earlier records of their partition."""
    return profile.late_records(read_log(spark, folder), delay_seconds)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition's offsets, including a start above zero."""
    return profile.offset_gaps(read_log(spark, folder))


def envelope_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rule violations, written to a quarantine table."""
    out = f"{job_dir(spark, 'envelope_validate')}/quarantine"
    profile.envelope_violations(read_log(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema("topic string, partition int, offset bigint, rule string").parquet(out)


def retry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One record per sent message, with the number of stored copies."""
    return profile.retry_dedupe(read_log(spark, folder))


def purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per user key and product after removing retried copies."""
    return profile.purchase_counts(read_log(spark, folder))


def partition_by_key(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """CRC-32 partition of each keyed record."""
    return profile.partition_by_key(read_log(spark, folder), n)


def partition_by_key_murmur2(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The Java client's murmur2 partition of each keyed record."""
    return profile.partition_by_key_murmur2(read_log(spark, folder), n)


def partition_keyless(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Round-robin partitions for keyless records, by per-topic sequence."""
    return profile.partition_keyless(read_log(spark, folder), n)


def publish_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log once per codec, read each copy back and compare with the log.

    Copies are compared by digests of their offset ranges, so no records are moved for it.
    """
    log, root = read_log(spark, folder), job_dir(spark, "publish_compressed")
    range_digests(log).write.parquet(f"{root}/digests")
    want = spark.read.parquet(f"{root}/digests")
    rows = []
    for codec in CODECS:
        path = f"{root}/{codec}"
        (log.write.option("compression", "uncompressed" if codec == "none" else codec)
         .partitionBy("topic", "partition").parquet(path))
        found = range_digests(spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)).persist()
        records = found.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
        rows.append((codec, records, unequal_ranges(want, found).isEmpty()))
        found.unpersist()
    return spark.createDataFrame(rows, "codec string, records bigint, same boolean")


def topic_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and types that the JSON values of each topic hold."""
    return schema_profile(read_log(spark, folder))
