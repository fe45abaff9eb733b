"""Producer jobs: turn tables and landed text into records of new or existing topics."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake.functions import jsonval as J
from topiclake.functions.text import split_lines_any, split_lines_lf
from topiclake.operators.messages import (PURCHASE_PRODUCTS, PURCHASE_USERS, decode_members,
                                          produced_purchase_line, seeded_draw, uuid_from)
from topiclake.operators.intake import publish_landed
from topiclake.operators.publish import placement, publish, undelivered
from topiclake.plans.services import judged_requests
from topiclake.schemas import CHAT, FOOD_ORDER, POST
from topiclake.session import job_dir
from topiclake.sources.store import TopicStore
from topiclake.sources.tables import read_log, read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "events")
    return ev.withColumn("ts", F.col("ts").cast("timestamp"))


def _decoded(store: TopicStore, receipts: DataFrame, topic: str, schema: dict[str, str]) -> DataFrame:
    stored = store.read(topic).select("partition", "offset", "value")
    obj = J.json_object(J.utf8_text("value"))
    return receipts.join(stored, ["partition", "offset"]).select(
        "*", *decode_members(obj, schema)).drop("value", "topic")


def purchase_events_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish purchase events keyed by user to a 3-partition topic, read back, summarize."""
    ev = _events(spark, folder).where(F.col("event_type") == "purchase")
    store = TopicStore(spark, job_dir(spark, "purchase_events_roundtrip"))
    key = F.col("user_id").cast("string")
    publish(store, ev, "purchases", 3, ["event_id"], key=key,
            value=J.encode_json("event_id", "user_id", "value"), timestamp=F.col("ts"),
            keyless=F.pmod(F.col("event_id"), F.lit(3)))
    back = store.read("purchases")
    obj = J.json_object(J.utf8_text("value"))
    decoded = back.select("partition", "offset", J.member_integer(obj, "event_id").alias("event_id"),
                          J.member_integer(obj, "user_id").alias("user_id"))
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), (F.max("offset") + 1).alias("end_offset"),
        F.countDistinct("user_id").alias("users"), F.max("event_id").alias("last_event_id"))


def food_order_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each event as a keyless JSON food order on a new 3-partition 'orders' topic."""
    ev = _events(spark, folder).select(
        "event_id", "ts", uuid_from(F.concat(F.lit("order:"), F.col("event_id").cast("string"))).alias("order_id"),
        F.col("user_id").cast("string").alias("user"), F.col("event_type").alias("item"),
        F.lit(1).cast("bigint").alias("quantity"))
    store = TopicStore(spark, job_dir(spark, "food_order_publish"))
    receipts = publish(store, ev, "orders", 3, ["event_id"],
                       value=J.encode_json("order_id", "user", "item", "quantity"), timestamp=F.col("ts"))
    return _decoded(store, receipts, "orders", FOOD_ORDER).select(
        "event_id", "partition", "offset", "order_id", "user", "item", "quantity")


def post_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each event as a keyless JSON post on a new 3-partition 'my_test_topic'."""
    ev = _events(spark, folder).select(
        "event_id", "ts", F.col("user_id").cast("string").alias("author"),
        F.col("event_type").alias("content"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"))
    store = TopicStore(spark, job_dir(spark, "post_publish"))
    receipts = publish(store, ev, "my_test_topic", 3, ["event_id"],
                       value=J.encode_json("author", "content", "created_at"), timestamp=F.col("ts"))
    return _decoded(store, receipts, "my_test_topic", POST).select(
        "event_id", "partition", "offset", "author", "content", "created_at")


def _purchases(rows: DataFrame, seed: Column) -> DataFrame:
    """``rows`` with the key ``k`` and value ``v`` of a purchase drawn by a text seed."""
    def draw(what: str, names: list[str]) -> Column:
        at = seeded_draw(F.concat(F.lit(f"{what}:"), seed), len(names)) + 1
        return F.element_at(F.array(*[F.lit(x) for x in names]), at)
    return rows.withColumn("k", draw("user", PURCHASE_USERS)).withColumn("v", draw("product", PURCHASE_PRODUCTS))


def purchase_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One drawn purchase per event, CRC-32 partitioned by key, with a send log line."""
    ev = _purchases(_events(spark, folder).select("event_id", "ts"), F.col("event_id").cast("string"))
    root = job_dir(spark, "purchase_publish")
    store = TopicStore(spark, root)
    receipts = publish(store, ev, "purchases", 3, ["event_id"], key=F.col("k"), value=F.col("v"),
                       timestamp=F.col("ts"), receipt_cols=["k", "v"])
    missing = undelivered(receipts, store, "purchases").count()
    spark.createDataFrame([(missing,)], "undelivered bigint").write.mode("overwrite").parquet(f"{root}/report")
    return receipts.select("event_id", F.col("k").alias("key"), F.col("v").alias("value"), "partition", "offset",
                           produced_purchase_line("purchases", F.col("k"), F.col("v")).alias("log_line"))


def purchases_generate(spark: SparkSession, folder: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Append ``n`` drawn purchases to the stored 6-partition 'purchases' topic.

    Draws depend on the seed and the purchase's number alone. The report next to the new
    records counts those produced and those not delivered.
    """
    drawn = _purchases(spark.range(n).withColumnRenamed("id", "n"), F.concat(F.lit(f"{seed}:"), F.col("n").cast("string")))
    root = job_dir(spark, "purchases_generate")
    store = TopicStore(spark, root, base=read_log(spark, folder))
    receipts = publish(store, drawn, "purchases", 6, ["n"], key=F.col("k"), value=F.col("v"), receipt_cols=["k", "v"])
    missing = undelivered(receipts, store, "purchases").count()
    spark.createDataFrame([(n - missing, missing)], "produced bigint, undelivered bigint").write.parquet(f"{root}/report")
    return receipts.select("n", F.col("k").alias("key"), F.col("v").alias("value"), "partition", "offset",
                           produced_purchase_line("purchases", F.col("k"), F.col("v")).alias("log_line"))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Append purchase events to the stored 6-partition 'purchases' topic."""
    ev = _events(spark, folder).where(F.col("event_type") == "purchase")
    store = TopicStore(spark, job_dir(spark, "topic_publish"), base=read_log(spark, folder))
    key = F.col("user_id").cast("string")
    receipts = publish(store, ev.withColumn("key_text", key), "purchases", 6, ["event_id"], key=key,
                       value=J.encode_json("event_id", "user_id", "value"), timestamp=F.col("ts"),
                       keyless=F.pmod(F.col("event_id"), F.lit(6)), receipt_cols=["key_text"])
    return receipts.select("event_id", F.col("key_text").alias("key"), "partition", "offset")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_files").select("file_id", "written_at", "content")


def line_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files line by line, empty lines dropped, keyed by line number, appended to test-topic."""
    files = _files(spark, folder)
    lines = files.select("file_id", "written_at", F.posexplode(
        F.filter(split_lines_lf("content"), lambda s: F.length(s) > 0)).alias("line_no", "line"))
    lines = lines.withColumn("line_no", F.col("line_no").cast("bigint"))
    root = job_dir(spark, "line_publish")
    store = TopicStore(spark, root, base=read_log(spark, folder))
    receipts = publish(store, lines, "test-topic", 1, ["written_at", "file_id", "line_no"],
                       key=F.col("line_no").cast("string"), value=F.col("line"),
                       receipt_cols=["file_id", "line_no", "line"])
    receipts.agg(F.count(F.lit(1)).alias("sent")).write.mode("overwrite").parquet(f"{root}/report")
    return receipts.select("file_id", "line_no", F.col("line_no").cast("string").alias("key"),
                           F.col("line").alias("value"), "offset",
                           F.concat(F.lit("Queued message #"), F.col("line_no").cast("string"), F.lit(": "),
                                    F.col("line")).alias("log_line"))


def console_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the landed files, empty ones included, keyless to a new 3-partition topic."""
    files = _files(spark, folder)
    lines = files.select("file_id", "written_at", F.posexplode(split_lines_any("content")).alias("line_no", "line"))
    lines = lines.withColumn("line_no", F.col("line_no").cast("bigint"))
    store = TopicStore(spark, job_dir(spark, "console_publish"))
    receipts = publish(store, lines, "my_test_topic", 3, ["written_at", "file_id", "line_no"],
                       value=F.col("line"), receipt_cols=["file_id", "line_no"])
    stored = store.read("my_test_topic").select("partition", "offset", F.col("value").cast("string").alias("value"))
    return receipts.join(stored, ["partition", "offset"]).select("file_id", "line_no", "partition", "offset", "value")


def chat_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation turn as a chat message on a new single-partition chat-room topic."""
    conv = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", F.col("text").alias("message"), F.col("role").alias("user"))
    conv = conv.withColumn("_row", F.xxhash64("conv_id", "turn", "message", "user"))
    store = TopicStore(spark, job_dir(spark, "chat_publish"))
    receipts = publish(store, conv, "chat-room", 1, ["conv_id", "turn", "_row", "message", "user"],
                       value=J.encode_json("message", "user"), keyless=F.lit(0))
    out = _decoded(store, receipts.select("conv_id", "turn", "partition", "offset"), "chat-room", CHAT)
    return out.select("conv_id", "turn", "offset", "user", "message",
                      F.when(F.col("user").isNotNull() & F.col("message").isNotNull(),
                             F.concat(F.col("user"), F.lit(": "), F.col("message"))).alias("rendered"))


def publish_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Everything that landed published to a new log in one write, with an account of every item.

    Order requests go to 'orders', lines of files to 'test-topic', conversation turns to
    'chat-room', events to 'my_test_topic' and purchase events also to 'purchases'. Rejected
    requests are kept in ``root``/rejected with the reason.
    """
    root = root or job_dir(spark, "publish_counts")
    none, now = F.lit(None).cast("string"), F.current_timestamp()
    requests = judged_requests(read_table(spark, folder, "order_requests")).select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.array(F.unix_micros("received_at"), "request_id").alias("place"), none.alias("key"), F.col("body").alias("value"),
        F.col("received_at").alias("timestamp"), F.when(F.col("accepted"), 0).otherwise(1).alias("left_out"),
        F.when(~F.col("accepted"), F.struct("request_id", "reason")).alias("rejected"))

    # The kept lines of a file, and one row that counts its empty ones.
    lines = split_lines_lf("content")
    kept = F.transform(F.filter(lines, lambda s: F.length(s) > 0),
                       lambda s, n: F.struct(n.cast("bigint").alias("n"), s.alias("line"), F.lit(0).alias("left_out")))
    empty = F.struct(F.lit(None).cast("bigint").alias("n"), none.alias("line"),
                     F.size(F.filter(lines, lambda s: F.length(s) == 0)).alias("left_out"))
    files = _files(spark, folder).select("file_id", F.col("written_at").cast("timestamp").alias("written_at"), F.inline(
        F.when(empty["left_out"] > 0, F.array_append(kept, empty)).otherwise(kept)))
    lines = files.select(F.lit("test-topic").alias("topic"), F.lit(0).alias("partition"),
                         F.array(F.unix_micros("written_at"), "file_id", "n").alias("place"),
                         F.col("n").cast("string").alias("key"), F.col("line").alias("value"),
                         F.col("written_at").alias("timestamp"), "left_out")

    chat = read_table(spark, folder, "conversations").select("conv_id", "turn", F.col("text").alias("message"), F.col("role").alias("user"))
    chat = chat.select(F.lit("chat-room").alias("topic"), F.lit(0).alias("partition"),
                       F.array(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint")).alias("place"), none.alias("key"),
                       J.encode_json("message", "user").alias("value"), now.alias("timestamp"), F.lit(0).alias("left_out"))

    events = _events(spark, folder).withColumn("user", F.col("user_id").cast("string"))
    def of_events(rows: DataFrame, topic: str, partitions: int, key: Column, value: Column) -> DataFrame:
        partition = placement(key.cast("binary"), partitions, "crc32", F.pmod(F.col("event_id"), F.lit(partitions)))
        return rows.select(F.lit(topic).alias("topic"), partition.alias("partition"), F.array(F.col("event_id").cast("bigint")).alias("place"),
                           key.alias("key"), value.alias("value"), F.col("ts").alias("timestamp"), F.lit(0).alias("left_out"))
    created = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss")
    posts = of_events(events, "my_test_topic", 3, none, J.encode_json(
        F.col("user").alias("author"), F.col("event_type").alias("content"), created.alias("created_at")))
    purchases = of_events(events.where(F.col("event_type") == "purchase"), "purchases", 6, F.col("user"),
                          J.encode_json("event_id", "user_id", "value"))
    landed = requests
    for more in (lines, chat, posts, purchases):
        landed = landed.unionByName(more, allowMissingColumns=True)
    return publish_landed(landed, ["orders", "test-topic", "chat-room", "my_test_topic", "purchases"], root)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each events row as a UTF-8 JSON record value holding all its fields."""
    ev = read_table(spark, folder, "events")
    ts = F.date_format(F.col("ts").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return ev.select("event_id", J.encode_json("event_id", ts.alias("ts"), "user_id", "event_type",
                                               "value", "props").alias("value"))


def line_file_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose exact content repeats an earlier file."""
    files = read_table(spark, folder, "line_files").select(
        "file_id", "written_at", F.sha2("content", 256).alias("_h"), F.octet_length("content").alias("_n"))
    # Files are grouped by a SHA-256 digest and the byte length of their content.
    groups = files.groupBy("_h", "_n").agg(
        F.min_by("file_id", F.struct("written_at", "file_id")).alias("original_file_id"),
        F.count(F.lit(1)).alias("copies"))
    return files.join(groups, ["_h", "_n"]).select("file_id", "original_file_id", "copies")


def _json_serializer(row: dict) -> bytes:
    # The posts producer's value serializer: Python JSON, UTF-8 encoded.
    return json.dumps(row).encode("utf-8")


def _json_deserializer(value: bytes):
    try:
        return json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None


def custom_serde(spark: SparkSession, folder: str) -> DataFrame:
    """Posts built from events, encoded and decoded by caller-supplied Python functions."""
    from topiclake.operators.callbacks import deserializer, serializer
    ev = _events(spark, folder).select(
        "event_id", F.col("user_id").cast("string").alias("author"), F.col("event_type").alias("content"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"))
    enc = ev.withColumn("value", serializer(_json_serializer)(F.struct("author", "content", "created_at")))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("author", "content", "created_at")])
    dec = enc.withColumn("_d", deserializer(_json_deserializer, schema)(F.col("value")))
    same = (F.col("_d.author").eqNullSafe(F.col("author")) & F.col("_d.content").eqNullSafe(F.col("content"))
            & F.col("_d.created_at").eqNullSafe(F.col("created_at")))
    return dec.select("event_id", "value", F.col("_d.author").alias("author"), F.col("_d.content").alias("content"),
                      F.col("_d.created_at").alias("created_at"), same.alias("same"))
