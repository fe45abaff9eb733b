"""Streaming jobs over the stored tables: each reads its table as a stream until all is processed.

A second run with the same output folder goes on where the first one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.functions import jsonval as J
from topiclake.schemas import COMMIT_DDL, ENVELOPE_COLUMNS, ENVELOPE_DDL
from topiclake.session import job_dir
from topiclake.sources.tables import read_log, read_table, stream_table
from topiclake.streaming import consume as S
from topiclake.streaming.commits import run_group
from topiclake.streaming.handlers import chat_line, handle_stream
from topiclake.streaming.publish import publish_orders


def _records(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    log = stream_table(spark, folder, "topic_log").select(*ENVELOPE_COLUMNS)
    return log.where(F.col("topic") == topic) if topic is not None else log


def topic_subscribe(spark: SparkSession, folder: str, topic: str = "orders", root: str | None = None) -> DataFrame:
    """The records of one topic, delivered in offset order within each partition."""
    root = root or job_dir(spark, "topic_subscribe")
    S.deliver_in_order(_records(spark, folder, topic), f"{root}/sink", f"{root}/checkpoint")
    return S.read_batches(spark, f"{root}/sink", ENVELOPE_DDL).select(*ENVELOPE_COLUMNS)


def topic_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The log copied into a table laid out by topic and day."""
    root = root or job_dir(spark, "topic_archive")
    S.archive(_records(spark, folder), f"{root}/archive", f"{root}/checkpoint")
    return spark.read.schema(f"{ENVELOPE_DDL}, day date").parquet(f"{root}/archive").select(*ENVELOPE_COLUMNS, "day")


def stream_message_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running record counts per topic; the last ones are those of the whole log."""
    root = root or job_dir(spark, "stream_message_totals")
    S.running_totals(_records(spark, folder), f"{root}/totals", f"{root}/checkpoint")
    return S.latest_totals(spark, f"{root}/totals", "topic string, records bigint, with_value bigint")


def stream_dedupe(spark: SparkSession, folder: str, root: str | None = None, delay: str | None = None) -> DataFrame:
    """The log without retried copies; a copy is known for ``delay`` of record time, by default the log's span."""
    root = root or job_dir(spark, "stream_dedupe")
    if delay is None:
        first, last = read_log(spark, folder).agg(F.min("timestamp"), F.max("timestamp")).first()
        delay = f"{(last - first).days + 2 if first else 1} days"
    S.dedupe(_records(spark, folder), f"{root}/kept", f"{root}/checkpoint", delay)
    return spark.read.schema(ENVELOPE_DDL).parquet(f"{root}/kept").select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def stream_error_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Records of the JSON topics with their error class; bad ones are quarantined."""
    root = root or job_dir(spark, "stream_error_quarantine")
    S.quarantine(_records(spark, folder), f"{root}/good", f"{root}/bad", f"{root}/checkpoint")
    good, bad = (S.read_batches(spark, f"{root}/{side}", f"{ENVELOPE_DDL}, error string") for side in ("good", "bad"))
    return good.unionByName(bad).select("topic", "partition", "offset", "error")


def stream_order_enrich(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Shop orders with names, price and total, joined as they arrive."""
    root = root or job_dir(spark, "stream_order_enrich")
    until = read_log(spark, folder).agg(F.max("timestamp")).first()[0]
    S.enrich_orders(_records(spark, folder, "orders"), read_table(spark, folder, "catalog_snapshots"),
                    f"{root}/enriched", f"{root}/checkpoint", until)
    return spark.read.schema(S.ENRICHED_DDL).parquet(f"{root}/enriched")


def stream_consumer_lag(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each group partition's latest position and unread records, as commits arrive."""
    root = root or job_dir(spark, "stream_consumer_lag")
    commits = stream_table(spark, folder, "group_commits").select(*[c.split()[0] for c in COMMIT_DDL.split(", ")])
    S.track_lag(commits, read_log(spark, folder), f"{root}/state", f"{root}/checkpoint")
    return S.latest_totals(spark, f"{root}/state/lag", "group_id string, topic string, partition int, position bigint, lag bigint")


def stream_commits(spark: SparkSession, folder: str, group: str = "order-tracker", topic: str = "orders",
                   root: str | None = None) -> DataFrame:
    """A consumer group run as a stream, which commits its positions while it reads."""
    history = read_table(spark, folder, "group_commits").select(*[c.split()[0] for c in COMMIT_DDL.split(", ")])
    return run_group(_records(spark, folder), read_log(spark, folder), history, group, topic,
                     root or job_dir(spark, "stream_commits"))


def stream_record_handler(spark: SparkSession, folder: str, function: Callable[[dict], str] = chat_line,
                          root: str | None = None) -> DataFrame:
    """A caller's function run on every chat-room message as it arrives, by default the chat client's."""
    root = root or job_dir(spark, "stream_record_handler")
    return handle_stream(_records(spark, folder, "chat-room"), function, root, f"{root}/checkpoint")


def _whole(v: Column, name: str) -> Column:
    """A member that is a number with a whole value of 64 bits, however it is written."""
    m = J.member(v, name)
    number = F.when(J.variant_type(m) != "STRING", F.call_function("try_variant_get", m, F.lit("$"), F.lit("decimal(38,18)")))
    return J.let(number, lambda n: F.when((n == F.floor(n)) & (J.variant_type(m) != "BOOLEAN"), n.try_cast("bigint")))


def stream_order_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Accepted order requests, published to 'orders' as they arrive and read back from there."""
    root = root or job_dir(spark, "stream_order_publish")
    topic = publish_orders(stream_table(spark, folder, "order_requests"), root, f"{root}/checkpoint")
    order = J.json_object(F.col("value").cast("string"))
    return topic.read().select("request_id", "offset", order.alias("_o")).select(
        "request_id", "offset", J.member_string(F.col("_o"), "productId").alias("product_id"),
        J.member_string(F.col("_o"), "userId").alias("user_id"), _whole(F.col("_o"), "quantity").alias("quantity"))
