"""Summaries of a stored topic log: counts, sizes, keys, gaps and lateness.

Every function takes an envelope DataFrame and returns a DataFrame.  The
aggregations combine map-side before they shuffle, so a hot key or a hot
partition costs no more than any other group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.hashing import crc32_hash, murmur2_unsigned
from topiclake.functions.jsonval import is_valid_utf8, utf8_text
from topiclake.functions.text import decode_replace
from topiclake.operators.ordered import number_rows, previous_row, running_max_before

# Offsets per chunk when ordered work is split inside one topic partition.
OFFSET_CHUNK = 1 << 16
MOST_COUNTERS = 1_000_000


def _bytes(c: str) -> F.Column:
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint")


def message_totals(log: DataFrame) -> DataFrame:
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("with_value"),
        F.sum(_bytes("value")).alias("value_bytes"),
        F.count("key").alias("keyed"))


def topic_list(log: DataFrame) -> DataFrame:
    return log.select("topic").distinct()


def topic_describe(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.sum(_bytes("value")).alias("value_bytes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def record_metadata(log: DataFrame) -> DataFrame:
    return log.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNotNull().alias("has_key"),
        F.octet_length("key").alias("key_bytes"),
        F.octet_length("value").alias("value_bytes"))


def text_roundtrip(log: DataFrame) -> DataFrame:
    return log.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        (F.col("key").isNull() | is_valid_utf8("key")).alias("key_ok"),
        (F.col("value").isNull() | is_valid_utf8("value")).alias("value_ok"))


def topic_dump(log: DataFrame, topic: str = "orders") -> DataFrame:
    return (log.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", decode_replace("value").alias("text")))


def key_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key bytes) for keyed records."""
    return log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"))


def topic_sizes(log: DataFrame) -> DataFrame:
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))


def hot_keys_topk(log: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` keys with most records per topic, with their share.

    Top-k runs in two rounds: per (topic, key-hash bucket) and then over the
    at most ``k * buckets`` survivors per topic, so no task sees all keys of a
    topic.  Ties go to the smaller key in unsigned byte order.
    """
    counts = key_counts(log).withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    order = [F.col("records").desc(), F.col("key").asc()]
    local = (counts.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_b"))
    ranked = (local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
              .where(F.col("rank") <= k))
    return (ranked.join(topic_sizes(log), "topic")
            .select("topic", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("topic_records")).alias("share")))


def partition_skew(log: DataFrame) -> DataFrame:
    per = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_bytes("key") + _bytes("value")).alias("b"))
    return per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.max("n").alias("max_records"),
        F.min("n").alias("min_records"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_records"),
        F.max("b").alias("max_bytes"),
        F.min_by("partition", F.struct((-F.col("n")).alias("neg"), F.col("partition"))).alias("hottest_partition"),
    ).select("topic", "partitions", "max_records", "min_records", "mean_records",
             (F.col("max_records") / F.col("mean_records")).alias("skew"),
             "max_bytes", F.col("hottest_partition").cast("int"))


def approx_distinct_keys(log: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct keys per topic partition from one theta sketch each.

    The sketch counts exactly until it holds 2 ** ``lg_entries`` keys and is off by about one
    in the root of that number beyond. The prefix keeps an empty key countable.
    """
    keys = f"theta_sketch_estimate(theta_sketch_agg(concat('k', hex(key)), {int(lg_entries)}))"
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.expr(keys), F.lit(0)).cast("bigint").alias("keys_estimate"))


def value_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of value sizes (rank error 1/accuracy)."""
    sized = log.where(F.col("value").isNotNull()).select("topic", F.octet_length("value").alias("size"))
    q = sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("size").cast("bigint").alias("max_bytes"))
    return q.select("topic", "values", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
                    "max_bytes")


def approx_hot_keys(log: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of their topic's records.

    A frequent-items sketch per topic (``approx_top_k``, merged map-side)
    names candidates, which are then counted exactly.  At most 1 / threshold
    keys can qualify; twice as many are named, from enough counters that no
    key's count is off by half the threshold.  A threshold too small for the
    sketch is an error.  Keys are sketched by the hex text of their bytes.
    """
    candidates = math.ceil(2 / threshold)
    tracked = max(10_000, 10 * candidates)
    if tracked > MOST_COUNTERS:
        raise ValueError(f"a threshold of {threshold} needs {tracked} counters; the sketch holds {MOST_COUNTERS}")
    keyed = log.where(F.col("key").isNotNull()).select("topic", F.hex("key").alias("_k"))
    top = keyed.groupBy("topic").agg(
        F.expr(f"approx_top_k(_k, {candidates}, {tracked})").alias("_top"))
    cand = top.select("topic", F.explode("_top.item").alias("_k")).select("topic", F.unhex("_k").alias("key"))
    # At most `candidates` keys per topic, so the candidate list is broadcast.
    counts = (log.join(F.broadcast(cand), ["topic", "key"], "left_semi")
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    return (counts.join(topic_sizes(log), "topic")
            .where(F.col("records") >= F.lit(threshold) * F.col("topic_records"))
            .select("topic", "key", F.col("records").alias("records_estimate")))


def throughput_hourly(log: DataFrame) -> DataFrame:
    return (log.withColumn("window_start", F.date_trunc("hour", "timestamp"))
            .groupBy("topic", "window_start").agg(
                F.count(F.lit(1)).alias("records"),
                F.sum(_bytes("value")).alias("value_bytes"),
                F.countDistinct("key").alias("keys")))


def late_records(log: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Records whose timestamp is more than the delay behind an earlier record."""
    base = log.select("topic", "partition", "offset", "timestamp")
    chunk = F.floor(F.col("offset") / OFFSET_CHUNK)
    with_max = running_max_before(base, ["topic", "partition"], ["offset"], chunk, "timestamp", "_m")
    behind = F.unix_micros("_m") - F.unix_micros("timestamp")
    return (with_max.withColumn("behind_us", behind)
            .where(F.col("behind_us") > F.lit(int(delay_seconds * 1_000_000)))
            .select("topic", "partition", "offset", "timestamp", "behind_us"))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Holes in each partition's offsets, and a first offset above zero."""
    offs = log.select("topic", "partition", "offset").distinct()
    chunk = F.floor(F.col("offset") / OFFSET_CHUNK)
    prev = previous_row(offs, ["topic", "partition"], ["offset"], chunk, ["offset"])
    holes = (prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") > F.col("prev_offset") + 1))
             .select("topic", "partition", F.col("prev_offset").alias("after_offset"),
                     F.col("offset").alias("next_offset"),
                     (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))
    starts = (offs.groupBy("topic", "partition").agg(F.min("offset").alias("s"))
              .where(F.col("s") > 0)
              .select("topic", "partition", F.lit(None).cast("bigint").alias("after_offset"),
                      F.col("s").alias("next_offset"), F.col("s").alias("missing")))
    return holes.unionByName(starts)


ENVELOPE_RULES = ("empty_topic", "negative_partition", "negative_offset", "null_timestamp",
                  "duplicate_position")


def envelope_violations(log: DataFrame) -> DataFrame:
    """One row per (record, broken envelope rule)."""
    pos = Window.partitionBy("topic", "partition", "offset")
    checked = log.select("topic", "partition", "offset", "timestamp",
                         F.count(F.lit(1)).over(pos).alias("_holders"))
    rules = F.array_compact(F.array(
        F.when(F.col("topic").isNull() | (F.col("topic") == ""), F.lit("empty_topic")),
        F.when(F.col("partition").isNull() | (F.col("partition") < 0), F.lit("negative_partition")),
        F.when(F.col("offset").isNull() | (F.col("offset") < 0), F.lit("negative_offset")),
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
        F.when(F.col("_holders") > 1, F.lit("duplicate_position"))))
    return checked.select("topic", "partition", "offset", F.explode(rules).alias("rule"))


def retry_copies(log: DataFrame) -> DataFrame:
    """Records kept by retry de-duplication, with how many rows each stands for.

    Copies share topic, partition, key bytes, value bytes and timestamp; the
    one with the smallest offset is kept.
    """
    return log.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))


def retry_dedupe(log: DataFrame) -> DataFrame:
    return retry_copies(log).select("topic", "partition", "offset", "copies")


def deduplicated(log: DataFrame) -> DataFrame:
    """The envelope rows kept by retry de-duplication."""
    return retry_copies(log).select("key", "value", "topic", "partition", "offset", "timestamp")


def purchase_counts(log: DataFrame, topic: str = "purchases") -> DataFrame:
    kept = deduplicated(log.where(F.col("topic") == topic)).where(F.col("value").isNotNull())
    return (kept.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
        .select(decode_replace("key").alias("user"), decode_replace("value").alias("product"),
                "purchases", "first_ts", "last_ts"))


def partition_by_key(log: DataFrame, n: int = 3) -> DataFrame:
    keyed = log.where(F.col("key").isNotNull())
    h = crc32_hash("key")
    return keyed.select("topic", "partition", "offset", h.alias("key_hash"),
                        F.pmod(h, F.lit(n)).cast("int").alias("assigned"))


def partition_by_key_murmur2(log: DataFrame, n: int = 3) -> DataFrame:
    keyed = log.where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", murmur2_unsigned("key").alias("_h"))
    signed = F.when(F.col("_h") >= F.lit(2**31), F.col("_h") - F.lit(2**32)).otherwise(F.col("_h")).cast("int")
    return keyed.select("topic", "partition", "offset", signed.alias("murmur2"),
                        F.pmod(F.col("_h").bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(n)).cast("int").alias("assigned"))


def partition_keyless(log: DataFrame, n: int = 3) -> DataFrame:
    """Round-robin placement of keyless records by their per-topic sequence."""
    keyless = log.where(F.col("key").isNull()).select("topic", "partition", "offset")
    chunk = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("offset") / OFFSET_CHUNK)
    numbered = number_rows(keyless, ["partition", "offset"], ["topic"], out="seq", chunk=chunk)
    return numbered.select("topic", "partition", "offset", "seq",
                           F.pmod(F.col("seq"), F.lit(n)).cast("int").alias("assigned"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the reports above return; the tests compare both.
MESSAGE_TOTALS_SQL = """
SELECT topic, count(*) AS records, count(value) AS with_value,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(key) AS keyed
FROM topic_log GROUP BY topic
"""

TOPIC_LIST_SQL = "SELECT DISTINCT topic FROM topic_log"

TOPIC_DESCRIBE_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") + 1 AS end_offset, coalesce(sum(octet_length(value)), 0) AS value_bytes,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_log GROUP BY topic, "partition"
"""

RECORD_METADATA_SQL = """
SELECT topic, "partition", "offset", "timestamp", key IS NOT NULL AS has_key,
       octet_length(key)::INTEGER AS key_bytes, octet_length(value)::INTEGER AS value_bytes
FROM topic_log
"""

RETRY_DEDUPE_SQL = """
SELECT topic, "partition", min("offset") AS "offset", count(*) AS copies
FROM topic_log GROUP BY topic, "partition", key, value, "timestamp"
"""

PARTITION_SKEW_SQL = """
WITH per AS (
  SELECT topic, "partition", count(*) AS n,
         sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS b
  FROM topic_log GROUP BY topic, "partition")
SELECT topic, count(*) AS partitions, max(n) AS max_records, min(n) AS min_records,
       sum(n) / count(*) AS mean_records, max(n) / (sum(n) / count(*)) AS skew, max(b) AS max_bytes,
       first("partition" ORDER BY n DESC, "partition") AS hottest_partition
FROM per GROUP BY topic
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev AS after_offset, "offset" AS next_offset, "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" > prev + 1
UNION ALL
SELECT topic, "partition", NULL, min("offset"), min("offset") FROM o
GROUP BY topic, "partition" HAVING min("offset") > 0
"""

LATE_RECORDS_SQL = """
WITH m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM topic_log)
SELECT topic, "partition", "offset", "timestamp", epoch_us(mx) - epoch_us("timestamp") AS behind_us
FROM m WHERE epoch_us(mx) - epoch_us("timestamp") > 60000000
"""

THROUGHPUT_HOURLY_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS window_start, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(DISTINCT key) AS keys
FROM topic_log GROUP BY topic, date_trunc('hour', "timestamp")
"""

HOT_KEYS_TOPK_SQL = """
WITH k AS (SELECT topic, key, count(*) AS records FROM topic_log WHERE key IS NOT NULL GROUP BY topic, key),
t AS (SELECT topic, count(*) AS n FROM topic_log GROUP BY topic),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k)
SELECT r.topic, rank::INTEGER AS rank, key, records, records / n AS share
FROM r JOIN t USING (topic) WHERE rank <= 10
"""


ENVELOPE_VIOLATIONS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY topic, "partition", "offset") AS holders FROM topic_log)
SELECT topic, "partition", "offset", 'empty_topic' AS rule FROM c WHERE topic IS NULL OR topic = ''
UNION ALL SELECT topic, "partition", "offset", 'negative_partition' FROM c WHERE "partition" IS NULL OR "partition" < 0
UNION ALL SELECT topic, "partition", "offset", 'negative_offset' FROM c WHERE "offset" IS NULL OR "offset" < 0
UNION ALL SELECT topic, "partition", "offset", 'null_timestamp' FROM c WHERE "timestamp" IS NULL
UNION ALL SELECT topic, "partition", "offset", 'duplicate_position' FROM c WHERE holders > 1
"""
