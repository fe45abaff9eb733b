"""Producer delivery jobs over the send log and the stored topic log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from topiclake.operators import sends
from topiclake.session import job_dir
from topiclake.sources.store import TopicStore
from topiclake.sources.tables import read_log, read_table


def _sends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "send_log")


def send_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt resolved to the first attempt of its retry chain."""
    return sends.chains(_sends(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent but never stored, with a per-topic count written beside them."""
    root = job_dir(spark, "delivery_audit")
    audit = sends.delivery_audit(_sends(spark, folder), read_log(spark, folder))
    audit.write.mode("overwrite").parquet(f"{root}/undelivered")
    back = spark.read.parquet(f"{root}/undelivered")
    back.groupBy("topic").count().withColumnRenamed("count", "undelivered").write.mode("overwrite").parquet(
        f"{root}/per_topic")
    return back


def send_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, messages, deliveries, failures, retries and error codes per client and topic."""
    return sends.send_outcome_summary(_sends(spark, folder))


def delivery_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery-callback log line per producer attempt."""
    return sends.delivery_report_lines(_sends(spark, folder))


def ack_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 99th percentile acknowledgement time per client, hour and outcome."""
    return sends.ack_latency_quantiles(_sends(spark, folder))


def resend_undelivered(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every message that was sent but never stored, appended to the log once more.

    The new records go to ``root``/records, how many there are per topic to ``root``/sent_again.
    """
    store = TopicStore(spark, root or job_dir(spark, "resend_undelivered"), base=read_log(spark, folder))
    missing = sends.undelivered_messages(_sends(spark, folder), store.read())
    sent = sends.send_again(missing, store, dt.datetime.now(dt.timezone.utc))
    sent.groupBy("topic").count().write.parquet(f"{store.root}/sent_again")
    return sent
