"""Producer attempts: retry chains, delivery checks and outcome summaries.

``retry_of`` links form chains of attempts.  Roots are found by pointer
jumping: each round joins the retries with themselves so every attempt
points twice as far up its chain, so a chain of length L resolves in about
log2(L) rounds.  Most attempts are neither retried nor retries; they take no
part in that, and only their ids are read to complete the result.  Each
round's table is checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import python_bytes_repr
from topiclake.operators.ordered import number_rows
from topiclake.schemas import ENVELOPE_DDL
from topiclake.sources.store import TopicStore


def distinct_attempts(send_log: DataFrame) -> DataFrame:
    """One row per attempt_id (rows equal in attempt_id are copies)."""
    return send_log.dropDuplicates(["attempt_id"])


def _parents(send_log: DataFrame) -> DataFrame:
    """(attempt_id, parent) of every retry whose parent is in the log and not the retry itself.

    Attempts without a link stay out of the join, which would deal all of them to one task.
    """
    asked = (send_log.where(F.col("retry_of").isNotNull() & (F.col("retry_of") != F.col("attempt_id")))
             .select("attempt_id", "retry_of").dropDuplicates(["attempt_id"]))
    # Ids take far more memory than their compressed files, so they must not be sent to every task.
    ids = send_log.select(F.col("attempt_id").alias("retry_of")).hint("merge")
    return asked.join(ids, "retry_of", "left_semi").select("attempt_id", F.col("retry_of").alias("parent")).checkpoint()


def _jump(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(attempt_id, parent) of retries -> (attempt_id, root, depth, resolved)."""
    state = links.select("attempt_id", F.col("parent").alias("jump"), F.lit(1).cast("long").alias("depth"))
    unresolved_before = None
    for _ in range(max_rounds):
        # A jump target missing from the retries is a root, which ends the chain.
        nxt = state.alias("a").join(state.alias("b"), F.col("a.jump") == F.col("b.attempt_id"), "left").select(
            F.col("a.attempt_id").alias("attempt_id"),
            F.coalesce(F.col("b.jump"), F.col("a.jump")).alias("jump"),
            (F.col("a.depth") + F.coalesce(F.col("b.depth"), F.lit(0))).alias("depth"),
            F.col("b.attempt_id").isNull().alias("_stable"))
        nxt = nxt.checkpoint()
        unresolved = nxt.where(~F.col("_stable")).count()
        state = nxt.drop("_stable")
        if unresolved == 0 or unresolved == unresolved_before:
            return nxt.select("attempt_id", F.col("jump").alias("root"), "depth", F.col("_stable").alias("resolved"))
        unresolved_before = unresolved
    raise RuntimeError("retry chains did not resolve")


def chains(send_log: DataFrame) -> DataFrame:
    """attempt_id, root_attempt_id, depth, chain_size for every distinct attempt.

    In a loop of retry_of the link of the smallest attempt_id does not count,
    so a loop and all that leads into it have that attempt as their root.
    """
    retries = _resolve(send_log)
    sizes = retries.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("chain_size"))
    roots = sizes.select(F.col("root").alias("attempt_id"), "root", F.lit(0).cast("long").alias("depth"), "chain_size")
    known = retries.join(sizes, "root").select(*roots.columns).unionByName(roots)
    # All other attempts are chains of their own. One grouping adds them and drops repeated rows.
    found = (send_log.select("attempt_id").unionByName(known, allowMissingColumns=True)
             .groupBy("attempt_id").agg(*[F.max(c).alias(c) for c in ("root", "depth", "chain_size")]))
    return found.select("attempt_id", F.coalesce("root", "attempt_id").alias("root_attempt_id"),
                        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                        F.coalesce("chain_size", F.lit(1)).cast("long").alias("chain_size"))


def _loop_heads(links: DataFrame) -> DataFrame:
    """The smallest attempt of every loop, given the attempts that lead into loops.

    Each round doubles the walked distance and keeps the smallest attempt passed. Once every
    walk is longer than there are attempts, all walks end inside loops and reach all of them.
    """
    state = links.select("attempt_id", F.col("parent").alias("jump"), F.col("attempt_id").alias("low")).checkpoint()
    for _ in range(state.count().bit_length()):
        state = state.alias("a").join(state.alias("b"), F.col("a.jump") == F.col("b.attempt_id")).select(
            "a.attempt_id", "b.jump", F.least("a.low", "b.low").alias("low")).checkpoint()
    inside = state.select(F.col("jump").alias("attempt_id")).distinct()
    return state.where("low = attempt_id").join(inside, "attempt_id").select("attempt_id")


def _resolve(send_log: DataFrame) -> DataFrame:
    """(attempt_id, root, depth) of all attempts that are not roots themselves, loops cut."""
    links = _parents(send_log)
    jumped = _jump(links)
    looped = jumped.where(~F.col("resolved")).select("attempt_id")
    if not looped.isEmpty():
        jumped = _jump(links.join(_loop_heads(links.join(looped, "attempt_id")), "attempt_id", "left_anti"))
    return jumped.drop("resolved")


def _rooted(attempts: DataFrame, retries: DataFrame) -> DataFrame:
    """Add root_attempt_id, given the roots of all attempts that are not roots themselves."""
    return (attempts.join(retries.select("attempt_id", "root"), "attempt_id", "left")
            .withColumn("root_attempt_id", F.coalesce("root", "attempt_id")).drop("root"))


def with_roots(send_log: DataFrame, retries: DataFrame | None = None) -> DataFrame:
    att = distinct_attempts(send_log)
    roots = att.select(F.col("attempt_id").alias("root_attempt_id"), F.col("client_id").alias("root_client"),
                       F.col("topic").alias("root_topic"))
    return _rooted(att, _resolve(send_log) if retries is None else retries).join(roots, "root_attempt_id")


def delivered_chains(send_log: DataFrame, retries: DataFrame, log: DataFrame) -> DataFrame:
    """Roots of chains with an acknowledged attempt whose record is stored.

    Keys and values are only compared at their place in the log; roots are looked up by id.
    """
    acked = send_log.where(F.col("error").isNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
    stored = log.select("topic", "partition", "offset", F.col("key").alias("_k"), F.col("value").alias("_v"))
    hit = (acked.join(stored, ["topic", "partition", "offset"])
           .where(F.col("key").eqNullSafe(F.col("_k")) & F.col("value").eqNullSafe(F.col("_v"))))
    return _rooted(hit.select("attempt_id"), retries).select("root_attempt_id").distinct()


def delivery_audit(send_log: DataFrame, log: DataFrame) -> DataFrame:
    retries = _resolve(send_log)
    att = with_roots(send_log, retries)
    done = delivered_chains(send_log, retries, log)
    last = F.struct("sent_at", "attempt_id")
    return (att.join(done, "root_attempt_id", "left_anti").groupBy("root_attempt_id").agg(
        F.first("root_client").alias("client_id"), F.first("root_topic").alias("topic"),
        F.count(F.lit(1)).alias("attempts"), F.max_by("error", last).alias("last_error")))


def undelivered_messages(send_log: DataFrame, log: DataFrame) -> DataFrame:
    """(root_attempt_id, topic, key, value): the first attempts of all undelivered chains."""
    retries = _resolve(send_log)
    settled = retries.select(F.col("attempt_id").alias("root_attempt_id")).unionByName(delivered_chains(send_log, retries, log))
    return (send_log.select(F.col("attempt_id").alias("root_attempt_id"), "topic", "key", "value")
            .join(settled, "root_attempt_id", "left_anti").dropDuplicates(["root_attempt_id"]))


def send_again(messages: DataFrame, store: TopicStore, sent_at: dt.datetime) -> DataFrame:
    """Append ``messages`` (root_attempt_id, topic, key, value) to their topics in ``store``.

    A topic keeps its number of partitions, a new one has one. Keys choose the partition by their
    CRC-32; messages without a key are spread. Offsets go on after the stored ones in the order of
    root_attempt_id. Returns the appended records as stored, with root_attempt_id.
    """
    messages = messages.checkpoint()  # numbering reads them more than once
    ends = store.read().groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).checkpoint()
    widths = ends.groupBy("topic").agg((F.max("partition") + 1).alias("width"))
    width = F.coalesce("width", F.lit(1))
    chosen = F.when(F.col("key").isNotNull(), F.pmod(F.crc32("key"), width)).otherwise(F.pmod(F.xxhash64("root_attempt_id"), width))
    placed = messages.join(widths, "topic", "left").withColumn("partition", chosen.cast("int"))
    place = ["topic", "partition"]
    numbered = number_rows(placed.drop("width"), ["root_attempt_id"], place, out="place")
    rows = (numbered.join(ends, place, "left")
            .withColumns({"offset": F.col("place") + F.coalesce("end", F.lit(0)), "timestamp": F.lit(sent_at).cast("timestamp")}))
    store.append(rows, ["root_attempt_id"])
    stored = store.spark.read.schema(f"{ENVELOPE_DDL}, root_attempt_id bigint").parquet(store.records_path)
    return (stored.join(ends, place, "left").where(F.col("offset") >= F.coalesce("end", F.lit(0)))
            .select("root_attempt_id", "topic", "partition", "offset", "key", "value"))


def send_outcome_summary(send_log: DataFrame) -> DataFrame:
    att = with_roots(send_log)
    ok = F.col("error").isNull() & F.col("offset").isNotNull()
    per_chain = att.groupBy("root_attempt_id", "root_client", "root_topic").agg(
        F.count(F.lit(1)).alias("_attempts"), F.max(ok.cast("int")).alias("_delivered"),
        F.sum(F.col("retry_of").isNotNull().cast("int")).alias("_retries"))
    summary = per_chain.groupBy("root_client", "root_topic").agg(
        F.sum("_attempts").cast("bigint").alias("attempts"), F.count(F.lit(1)).alias("messages"),
        F.sum("_delivered").cast("bigint").alias("delivered"), F.sum("_retries").cast("bigint").alias("retries"))
    # Error codes are a small set, so each group's map stays small.
    codes = (att.where(F.col("error").isNotNull()).groupBy("root_client", "root_topic", "error")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("root_client", "root_topic")
             .agg(F.map_from_entries(F.collect_list(F.struct("error", "n"))).alias("errors")))
    return (summary.join(codes, ["root_client", "root_topic"], "left")
            .select(F.col("root_client").alias("client_id"), F.col("root_topic").alias("topic"),
                    "attempts", "messages", "delivered", (F.col("messages") - F.col("delivered")).alias("failed"),
                    "retries", F.coalesce("errors", F.create_map().cast("map<string,bigint>")).alias("errors")))


def delivery_report_lines(send_log: DataFrame) -> DataFrame:
    """The delivery callback's log line for every attempt row."""
    k, v = python_bytes_repr("key"), python_bytes_repr("value")
    none = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("None"))
    ok = F.concat(F.lit("Order "), k, F.lit(":"), v, F.lit(" successfully produced to "), F.col("topic"),
                  F.lit(" ["), none("partition"), F.lit("] at offset "), none("offset"))
    bad = F.concat(F.lit("Delivery failed for Order "), k, F.lit(": "), F.col("error"))
    return send_log.select("attempt_id", F.when(F.col("error").isNull(), ok).otherwise(bad).alias("line"))


def ack_latency_quantiles(send_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = send_log.distinct().where(F.col("acked_at").isNotNull())
    lat = (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / 1000.0
    return (rows.select("client_id", F.date_trunc("hour", "sent_at").alias("window_start"),
                        F.col("error").isNull().alias("ok"), lat.alias("ms"))
            .groupBy("client_id", "window_start", "ok").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.percentile_approx("ms", [0.5, 0.99], accuracy).alias("_q"), F.max("ms").alias("max_ms"))
            .select("client_id", "window_start", "ok", "attempts", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p99_ms"), "max_ms"))


# Reference SQL (DuckDB dialect) for the chain and audit jobs; the tests
# compare.  Chains are walked down from their roots, so attempts inside a
# retry_of loop with no way out are not covered by it.
_WALK_SQL = """
WITH RECURSIVE att AS (SELECT DISTINCT ON (attempt_id) * FROM send_log ORDER BY attempt_id),
lnk AS (
  SELECT a.*, CASE WHEN a.retry_of <> a.attempt_id
                    AND a.retry_of IN (SELECT attempt_id FROM att) THEN a.retry_of END AS parent
  FROM att a),
walk(attempt_id, root_attempt_id, depth) AS (
  SELECT attempt_id, attempt_id, 0 FROM lnk WHERE parent IS NULL
  UNION ALL
  SELECT l.attempt_id, w.root_attempt_id, w.depth + 1 FROM lnk l JOIN walk w ON l.parent = w.attempt_id)
"""

SEND_CHAINS_SQL = _WALK_SQL + """
SELECT attempt_id, root_attempt_id, CAST(depth AS INTEGER) AS depth,
       count(*) OVER (PARTITION BY root_attempt_id) AS chain_size
FROM walk
"""

DELIVERY_AUDIT_SQL = _WALK_SQL + """,
a AS (SELECT lnk.*, w.root_attempt_id FROM lnk JOIN walk w USING (attempt_id)),
done AS (
  SELECT DISTINCT a.root_attempt_id FROM a JOIN topic_log t
    ON t.topic = a.topic AND t."partition" = a."partition" AND t."offset" = a."offset"
   AND t.key IS NOT DISTINCT FROM a.key AND t.value IS NOT DISTINCT FROM a.value
  WHERE a.error IS NULL AND a."partition" IS NOT NULL AND a."offset" IS NOT NULL),
ranked AS (
  SELECT a.*, count(*) OVER (PARTITION BY root_attempt_id) AS attempts,
         row_number() OVER (PARTITION BY root_attempt_id ORDER BY sent_at DESC NULLS LAST,
                            attempt_id DESC) AS rn
  FROM a WHERE root_attempt_id NOT IN (SELECT root_attempt_id FROM done))
SELECT k.root_attempt_id, r.client_id, r.topic, k.attempts, k.error AS last_error
FROM ranked k JOIN att r ON r.attempt_id = k.root_attempt_id
WHERE k.rn = 1
"""
