"""Consumer jobs: read topics from committed positions, decode, report, commit.

A group run reads each partition from the group's latest committed position
(or the start policy), writes what it accepted and rejected, and appends the
new committed positions: the greatest offset read + 1 per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.functions import jsonval as J
from topiclake.functions.rows import keep_rows
from topiclake.functions.text import decode_replace
from topiclake.operators import delays
from topiclake.operators import groups as G
from topiclake.operators.messages import (classify, consumed_purchase_line, decode_members, decode_objects,
                                          js_member_text, record_block, with_object)
from topiclake.operators.migration import migrate_log
from topiclake.operators.ordered import number_rows
from topiclake.operators.profile import OFFSET_CHUNK, deduplicated
from topiclake.operators.repartition import repartition_topic
from topiclake.schemas import COMMIT_DDL, FOOD_ORDER, ORDER, POST, TOPIC_SCHEMAS
from topiclake.session import job_dir
from topiclake.sources.tables import path_exists, read_log, read_table


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "group_commits").select(
        "group_id", "topic", "partition", "next_offset", "committed_at", "member_id")


def _with_own_commits(spark: SparkSession, commits: DataFrame, root: str) -> DataFrame:
    """``commits`` and those that earlier runs wrote below ``root``."""
    if not path_exists(spark, f"{root}/commits"):
        return commits
    return commits.unionByName(spark.read.schema(COMMIT_DDL).parquet(f"{root}/commits"))


def _run_folder(spark: SparkSession, root: str) -> str:
    """A new folder for this run's outputs, next to those of earlier runs."""
    n = 0
    while path_exists(spark, f"{root}/run-{n}"):
        n += 1
    return f"{root}/run-{n}"


class GroupRun:
    """One run of a consumer group over a topic, with its own output folder.

    Commits written by earlier runs in the same folder count as the group's
    history, so a rerun reads only records stored after them.
    """

    def __init__(self, spark: SparkSession, log: DataFrame, commits: DataFrame, group: str, topic: str,
                 root: str, policy: str = "earliest"):
        self.spark, self.log, self.group, self.topic, self.root = spark, log, group, topic, root
        self.commit_path = f"{root}/commits"
        self.history = _with_own_commits(spark, commits, root)
        self.starts = G.start_positions(log, self.history, group, topic, policy)

    def read(self) -> DataFrame:
        return G.read_from_positions(self.log, self.starts, self.topic)

    def commit(self, read: DataFrame) -> DataFrame:
        now = dt.datetime.now(dt.timezone.utc)
        new = G.new_commits(read, self.group, now)
        new.write.mode("append").parquet(self.commit_path)
        return self.spark.read.schema(COMMIT_DDL).parquet(self.commit_path)


def consume_objects(run: GroupRun, schema: dict[str, str], out: str) -> DataFrame:
    """Accept records holding one JSON object; quarantine the rest with their class."""
    read = with_object(run.read())
    read = read.withColumn("error", J.error_class("value", None, F.col("_obj")))
    read.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "error").write.mode(
        "overwrite").parquet(f"{out}/rejected")
    accepted = decode_objects(read.where(F.col("error").isNull()), schema)
    accepted.select("partition", "offset", *schema.keys()).write.mode("overwrite").parquet(f"{out}/accepted")
    run.commit(read.drop("_obj"))
    return run.spark.read.parquet(f"{out}/accepted")


def food_order_tracker(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The order-tracker group on 'orders': decode food orders, skip bad records, commit."""
    root = root or job_dir(spark, "food_order_tracker")
    run = GroupRun(spark, read_log(spark, folder), _commits(spark, folder), "order-tracker", "orders", root)
    return consume_objects(run, FOOD_ORDER, _run_folder(spark, root))


def post_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Every post on my_test_topic from the beginning, with no group and no commit."""
    root = job_dir(spark, "post_reader")
    recs = read_log(spark, folder).where(F.col("topic") == "my_test_topic")
    v = J.json_value(J.utf8_text("value"))
    checked = recs.withColumn("_v", v)
    keep_rows(checked, F.col("_v").isNull(), [
        "partition", "offset", F.when(F.col("value").isNull(), "null_value")
        .when(~J.is_valid_utf8("value"), "invalid_utf8").otherwise("malformed_json").alias("error")]).write.mode(
        "overwrite").parquet(f"{root}/rejected")
    obj = F.when(J.is_object(F.col("_v")), F.col("_v"))
    return keep_rows(checked, F.col("_v").isNotNull(), ["partition", "offset", *decode_members(obj, POST)])


def purchase_reader(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The purchase-loader group on 'purchases', logging each consumed key and value.

    A later run with the same ``root`` goes on where this one stopped.
    """
    root = root or job_dir(spark, "purchase_reader")
    run = GroupRun(spark, read_log(spark, folder), _commits(spark, folder), "purchase-loader", "purchases", root)
    read = run.read()
    out = read.select("partition", "offset", decode_replace("key").alias("key"), decode_replace("value").alias("value"))
    out = out.withColumn("log_line", consumed_purchase_line("purchases", F.col("key"), F.col("value")))
    path = _run_folder(spark, root)
    out.write.parquet(f"{path}/consumed")
    run.commit(read)
    return spark.read.parquet(f"{path}/consumed")


def line_reader(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The line-readers group on test-topic: numbered record blocks and a final total.

    A later run with the same ``root`` goes on where this one stopped, counting from 0 again.
    """
    root = root or job_dir(spark, "line_reader")
    run = GroupRun(spark, read_log(spark, folder), _commits(spark, folder), "line-readers", "test-topic", root)
    read = run.read()
    chunk = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("offset") / OFFSET_CHUNK)
    numbered = number_rows(read, ["partition", "offset"], [], out="n", chunk=chunk)
    out = numbered.select("partition", "offset", "n", record_block(
        F.col("n"), F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value")).alias("block"))
    path = _run_folder(spark, root)
    out.write.parquet(f"{path}/received")
    received = spark.read.parquet(f"{path}/received")
    received.agg(F.count(F.lit(1)).alias("received")).write.parquet(f"{path}/total")
    run.commit(read)
    return received


def chat_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each chat client's messages from its join to its last position, as 'user: message'."""
    log = read_log(spark, folder).where((F.col("topic") == "chat-room") & (F.col("partition") == 0))
    text, obj = F.col("_t"), F.col("_o")
    parsed = log.select("offset", J.utf8_text("value").alias("_t")).withColumn("_o", J.json_object("_t"))
    msgs = keep_rows(parsed, obj.isNotNull(), [
        "offset", F.concat(js_member_text(text, obj, "user"), F.lit(": "),
                           js_member_text(text, obj, "message")).alias("line")])
    ranges = G.chat_ranges(_commits(spark, folder)).select("group_id", "start_offset", "stop_offset")
    return G.records_in_ranges(msgs, ranges).select("group_id", "offset", "line")


def chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Join and leave times, offset range and messages received per chat client."""
    log = read_log(spark, folder).where((F.col("topic") == "chat-room") & (F.col("partition") == 0))
    ranges = G.chat_ranges(_commits(spark, folder))
    # Both ends of all ranges are counted in one pass: records below the stop less those below the start.
    ends = ranges.select("*", F.lit("chat-room").alias("topic"), F.lit(0).alias("partition"), F.inline(F.array(*[
        F.struct(F.col(end).alias("end"), F.lit(sign).alias("sign")) for end, sign in (("start_offset", -1), ("stop_offset", 1))])))
    counted = G.count_below(log.select("topic", "partition", "offset"), ends, ["topic", "partition"], "offset", "end", G.OFFSET_CHUNK, "below")
    return counted.groupBy("group_id", "joined_at", "left_at", "start_offset", "stop_offset", "commits").agg(
        F.sum(F.col("sign") * F.col("below")).alias("received")).select(
        "group_id", "joined_at", "left_at", "start_offset", "stop_offset", "received", "commits")


def start_position(spark: SparkSession, folder: str, group: str = "order-tracker", topic: str = "orders",
                   policy: str = "earliest") -> DataFrame:
    """Where a group starts in each partition: committed position or the start policy."""
    return G.start_positions(read_log(spark, folder), _commits(spark, folder), group, topic, policy)


def offset_commit_seek(spark: SparkSession, folder: str, group: str = "order-tracker",
                       root: str | None = None) -> DataFrame:
    """Read from a group's committed positions and commit the position after the batch.

    A later run with the same ``root`` goes on where this one stopped.
    """
    root = root or job_dir(spark, "offset_commit_seek")
    commits = _with_own_commits(spark, _commits(spark, folder), root)
    latest = G.latest_commits(commits.where(F.col("group_id") == group))
    pos = latest.where(F.col("position") >= 0).select("topic", "partition", "position")
    # One row per partition the group has committed on.
    read = read_log(spark, folder).where(G.at_or_after(pos.collect())).select("topic", "partition", "offset")
    path = f"{_run_folder(spark, root)}/read"
    read.write.parquet(path)
    got = spark.read.parquet(path)
    now = dt.datetime.now(dt.timezone.utc)
    ends = got.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    (pos.join(ends, ["topic", "partition"], "left")
     .select(F.lit(group).alias("group_id"), "topic", "partition",
             F.coalesce(F.col("_end"), F.col("position")).alias("next_offset"),
             F.lit(now).cast("timestamp").alias("committed_at"), F.lit(None).cast("string").alias("member_id"))
     .write.mode("append").parquet(f"{root}/commits"))
    return got


def group_reader_offsets(spark: SparkSession, folder: str, policy: str = "earliest") -> DataFrame:
    """Start and end offsets with which a Kafka reader fetches each group's unread records."""
    return G.reader_offsets(read_log(spark, folder), _commits(spark, folder), policy)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed position, log end and unread records per group partition."""
    return G.consumer_lag(read_log(spark, folder), _commits(spark, folder))


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return G.commit_rewinds(_commits(spark, folder))


def commit_gaps(spark: SparkSession, folder: str, gap_seconds: float = 3600.0) -> DataFrame:
    """Periods of an hour or more without commits on a group partition."""
    return G.commit_gaps(_commits(spark, folder), gap_seconds)


def error_policy(spark: SparkSession, folder: str, policy: str = "skip") -> DataFrame:
    """Class each JSON-topic record; skip writes rejects aside, fail stops on the first."""
    classed = classify(read_log(spark, folder), TOPIC_SCHEMAS).select("topic", "partition", "offset", "error")
    if policy == "fail":
        # Stops the job at a bad record, naming it.
        return classed.where(F.when(F.col("error").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                                   F.lit("@"), F.col("offset").cast("string"), F.lit(": "), F.col("error")))
            .cast("boolean")))
    if policy != "skip":
        raise ValueError(f"unknown error policy {policy!r}")
    root = job_dir(spark, "error_policy")
    classed.write.mode("overwrite").parquet(f"{root}/classed")
    back = spark.read.parquet(f"{root}/classed")
    back.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{root}/rejected")
    return back


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order fields from every record of 'orders', with an ok flag."""
    recs = read_log(spark, folder).where(F.col("topic") == "orders").select("partition", "offset", "value")
    return decode_objects(recs, ORDER).select("partition", "offset", "ok", *ORDER.keys())


def food_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Food orders and units per user and item, after removing retried copies."""
    kept = deduplicated(read_log(spark, folder).where(F.col("topic") == "orders"))
    dec = decode_objects(kept, FOOD_ORDER)
    dec = keep_rows(dec, F.col("order_id").isNotNull() & F.col("item").isNotNull(), ["user", "item", "quantity"])
    return dec.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
        F.sum(F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), 1).otherwise(0)).cast("bigint")
        .alias("bad_quantity"))


def chat_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Chat messages per user and day, with the user's share of the day."""
    kept = deduplicated(read_log(spark, folder).where(F.col("topic") == "chat-room"))
    obj = J.json_object(J.utf8_text("value"))
    msgs = kept.select(F.to_date("timestamp").alias("day"), obj.alias("_o"))
    msgs = msgs.select("day", J.member_string(F.col("_o"), "user").alias("user"),
                       J.member(F.col("_o"), "message").alias("_m"),
                       J.member_string(F.col("_o"), "message").alias("_ms"))
    msgs = keep_rows(msgs, F.col("user").isNotNull())
    empty = F.col("_m").isNull() | (J.variant_type(F.col("_m")) == "VOID") | (F.col("_ms") == "")
    per = msgs.groupBy("day", "user").agg(F.count(F.lit(1)).alias("messages"),
                                          F.sum(F.when(empty, 1).otherwise(0)).cast("bigint").alias("empty_messages"))
    days = per.groupBy("day").agg(F.sum("messages").alias("_day_total"))
    return per.join(days, "day").select("day", "user", "messages", "empty_messages",
                                        (F.col("messages") / F.col("_day_total")).alias("share"))


def post_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose created_at disagrees with the record timestamp by over a minute."""
    recs = read_log(spark, folder).where(F.col("topic") == "my_test_topic")
    obj = J.json_object(J.utf8_text("value"))
    posts = recs.select("partition", "offset", "timestamp", J.member_string(obj, "created_at").alias("created_at"))
    well_formed = F.col("created_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    created = F.when(well_formed, F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    skew = F.unix_seconds(F.date_trunc("second", "timestamp")) - F.unix_seconds(created)
    posts = posts.withColumn("skew_s", skew.cast("bigint"))
    return keep_rows(posts, F.col("skew_s").isNotNull() & (F.abs("skew_s") > 60),
                     ["partition", "offset", "created_at", "timestamp", "skew_s"])


def commit_positions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the commit history into a current-positions table, in two batches."""
    commits = _commits(spark, folder)
    table = G.PositionsTable(spark, f"{job_dir(spark, 'commit_positions')}")
    at = F.unix_micros("committed_at")
    first, last = commits.agg(F.min(at), F.max(at)).first()
    if first is not None:
        t = F.timestamp_micros(F.lit((first + last + 1) // 2))
        table.apply(commits.where(F.col("committed_at") < t))
        table.apply(commits.where(F.col("committed_at") >= t))
    return table.current()


def _chat_line(records):
    """The chat client's message callback: 'user: message' for each JSON object."""
    import json

    import pandas as pd

    def show(v):
        return "undefined" if v is _MISSING else ("null" if v is None else
                                                  v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    out = []
    for p, o, value in zip(records["partition"], records["offset"], records["value"]):
        try:
            obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if isinstance(obj, dict):
            out.append((p, o, show(obj.get("user", _MISSING)) + ": " + show(obj.get("message", _MISSING))))
    return pd.DataFrame(out, columns=["partition", "offset", "line"])


_MISSING = object()


def record_handler(spark: SparkSession, folder: str) -> DataFrame:
    """The chat client's per-message callback run over chat-room in offset order."""
    from topiclake.operators.callbacks import handle_records
    recs = read_log(spark, folder).where(F.col("topic") == "chat-room").select("topic", "partition", "offset", "value")
    return handle_records(recs, _chat_line, "partition int, offset bigint, line string")


def consume_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long records waited until each group had committed past them, per partition and hour."""
    return delays.consume_delay(read_log(spark, folder), _commits(spark, folder))


def log_migrate(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The log moved to a new store below ``root`` without retried copies, with all groups' positions."""
    return migrate_log(read_log(spark, folder), _commits(spark, folder), root or job_dir(spark, "log_migrate"))


def topic_repartition(spark: SparkSession, folder: str, topic: str = "purchases", partitions: int = 12,
                      root: str | None = None) -> DataFrame:
    """A topic spread over more partitions, each key's records in order and no group skipping any."""
    return repartition_topic(read_log(spark, folder), _commits(spark, folder), topic, partitions,
                             root or job_dir(spark, "topic_repartition"))
