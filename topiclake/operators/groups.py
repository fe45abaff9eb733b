"""Consumer groups: committed positions, where reading starts, lag, commits.

A group's committed value is the next offset it will read.  Position tables
hold one row per group partition, so they stay small next to the log and are
joined to it without moving the log more than once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.jsonval import compact_json
from topiclake.operators.ordered import count_below, previous_row

GROUP_PARTITION = ["group_id", "topic", "partition"]
# Offsets per chunk for range joins and counts against a partition's records.
OFFSET_CHUNK = 1 << 12


def distinct_commits(commits: DataFrame) -> DataFrame:
    return commits.select("group_id", "topic", "partition", "next_offset", "committed_at", "member_id").distinct()


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group partition (greatest committed_at, then next_offset)."""
    order = F.struct("committed_at", "next_offset", F.coalesce("member_id", F.lit("")))
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", order).alias("position"),
        F.max_by("committed_at", order).alias("last_commit_at"),
        F.max_by("member_id", order).alias("member_id"))


def partition_bounds(log: DataFrame, topic: str | None = None) -> DataFrame:
    src = log if topic is None else log.where(F.col("topic") == topic)
    return src.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))


def start_positions(log: DataFrame, commits: DataFrame, group: str, topic: str,
                    policy: str = "earliest") -> DataFrame:
    """Where ``group`` starts in each partition of ``topic``.

    The committed position when it is >= 0, otherwise the policy: earliest =
    smallest stored offset, latest = end offset, none = fail.
    """
    if policy not in ("earliest", "latest", "none"):
        raise ValueError(f"unknown start policy {policy!r}")
    pos = (latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
           .where(F.col("position") >= 0).select("partition", "position"))
    bounds = partition_bounds(log, topic).select("partition", "first_offset", "end_offset")
    joined = bounds.join(pos, "partition", "full_outer")
    fallback = F.col("first_offset") if policy != "latest" else F.col("end_offset")
    out = joined.select(
        "partition",
        F.coalesce(F.col("position"), fallback).alias("start_offset"),
        F.when(F.col("position").isNotNull(), F.lit("committed"))
        .otherwise(F.lit("latest" if policy == "latest" else "earliest")).alias("source"))
    if policy == "none":
        # Fails the job, naming a partition that has no committed position.
        out = out.where(F.when(F.col("source") == "committed", F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"no committed position for group {group} on {topic} partition "),
                                   F.col("partition").cast("string")))).cast("boolean"))
    return out


def at_or_after(starts: Iterable[tuple[str, int, int]]) -> Column:
    """A filter for the records from each (topic, partition, offset) on.

    Positions are literals, so the Parquet reader skips row groups read before.
    """
    terms = [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= o) for t, p, o in starts]
    while len(terms) > 1:  # pairwise, so that many partitions do not make a deep expression
        terms = [reduce(or_, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0] if terms else F.lit(False)


def read_from_positions(log: DataFrame, starts: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` at or after each partition's start offset.

    ``starts`` has one row per partition of the topic; those rows reach the driver.
    """
    return log.where(at_or_after((topic, *row) for row in starts.select("partition", "start_offset").collect()))


def reader_offsets(log: DataFrame, commits: DataFrame, policy: str = "earliest") -> DataFrame:
    """Start and end offsets, as a Kafka reader takes them, of every group's unread records.

    One row per group and topic. Partitions without a valid position start where ``policy``
    says, in Kafka's notation: -2 for the earliest record, -1 for the latest.
    """
    if policy not in ("earliest", "latest"):
        raise ValueError(f"unknown start policy {policy!r}")
    known = commits.select("group_id", "topic").distinct().join(
        partition_bounds(log).select("topic", "partition", "end_offset"), "topic")
    start = F.when(F.col("position") >= 0, F.col("position")).otherwise(-2 if policy == "earliest" else -1)
    found = (known.join(latest_commits(commits), GROUP_PARTITION, "full_outer")
             .select(*GROUP_PARTITION, start.alias("start"), F.coalesce("end_offset", F.lit(0)).alias("end"))
             .groupBy("group_id", "topic").agg(F.array_sort(F.collect_list(F.struct(
                 "partition", "start", F.greatest("start", "end").alias("end")))).alias("p")))

    def text(side: str) -> Column:
        listed = F.transform("p", lambda x: F.concat(F.lit('"'), x["partition"].cast("string"), F.lit('":'),
                                                     x[side].cast("string")))
        return F.concat(F.lit("{"), compact_json(F.col("topic").cast("variant")), F.lit(":{"),
                        F.array_join(listed, ","), F.lit("}}"))
    return found.select("group_id", "topic", text("start").alias("starting_offsets"), text("end").alias("ending_offsets"))


def new_commits(read: DataFrame, group: str, committed_at, member_id: str | None = None) -> DataFrame:
    """The commit rows after a run: greatest read offset + 1 per partition."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
        F.lit(member_id).cast("string").alias("member_id"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, log end and unread records per group partition."""
    latest = latest_commits(distinct_commits(commits))
    bounds = log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_total"))
    joined = latest.join(bounds, ["topic", "partition"], "left")
    point = F.when(F.col("position") < 0, F.lit(None)).otherwise(F.col("position"))
    pts = joined.withColumn("_point", point)
    counted = count_below(log.select("topic", "partition", "offset"), pts.where(F.col("_point").isNotNull()),
                          ["topic", "partition"], "offset", "_point", OFFSET_CHUNK, "_below")
    unresolved = pts.where(F.col("_point").isNull()).withColumn("_below", F.lit(0).cast("bigint"))
    allp = counted.unionByName(unresolved)
    return allp.select(
        "group_id", "topic", "partition", "position", "last_commit_at",
        F.coalesce(F.col("end_offset"), F.lit(0)).alias("end_offset"),
        (F.coalesce(F.col("_total"), F.lit(0)) - F.col("_below")).cast("bigint").alias("lag"))


def chat_ranges(commits: DataFrame, topic: str = "chat-room", prefix: str = "chat-") -> DataFrame:
    """Per chat client group: first and last committed position and times."""
    c = distinct_commits(commits).where(
        F.col("group_id").startswith(prefix) & (F.col("topic") == topic) & (F.col("partition") == 0)
        & (F.col("next_offset") >= 0))
    return c.groupBy("group_id").agg(
        F.min("committed_at").alias("joined_at"), F.max("committed_at").alias("left_at"),
        F.min("next_offset").alias("start_offset"), F.max("next_offset").alias("stop_offset"),
        F.count(F.lit(1)).alias("commits"))


def records_in_ranges(records: DataFrame, ranges: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Pairs (range row, record) with start_offset <= offset < stop_offset.

    A range join by offset buckets: each range lists the buckets it covers and
    meets only the records of those buckets, so work follows the output.
    """
    r = ranges.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("start_offset") / chunk), F.floor((F.greatest(F.col("stop_offset"), F.col("start_offset") + 1) - 1) / chunk))))
    recs = records.withColumn("_bucket", F.floor(F.col("offset") / chunk))
    return (r.join(recs, "_bucket")
            .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("stop_offset")))
            .drop("_bucket"))


def commit_rewinds(commits: DataFrame) -> DataFrame:
    c = distinct_commits(commits).where(F.col("next_offset") != -1)
    chunk = F.floor(F.unix_seconds("committed_at") / 86400)
    prev = previous_row(c, GROUP_PARTITION, ["committed_at", "next_offset", "member_id"], chunk, ["next_offset"])
    return (prev.where(F.col("next_offset") < F.col("prev_next_offset"))
            .select(*GROUP_PARTITION, "committed_at", F.col("prev_next_offset").alias("from_offset"),
                    F.col("next_offset").alias("to_offset"),
                    (F.col("prev_next_offset") - F.col("next_offset")).alias("rewound")))


def commit_gaps(commits: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    c = distinct_commits(commits)
    chunk = F.floor(F.unix_seconds("committed_at") / 86400)
    prev = previous_row(c, GROUP_PARTITION, ["committed_at", "next_offset", "member_id"], chunk,
                        ["committed_at", "next_offset"])
    gap = (F.unix_micros("committed_at") - F.unix_micros("prev_committed_at")) / 1e6
    return (prev.where(F.col("prev_committed_at").isNotNull()).withColumn("gap_s", gap)
            .where(F.col("gap_s") >= gap_seconds)
            .select(*GROUP_PARTITION, F.col("prev_committed_at").alias("gap_start"),
                    F.col("committed_at").alias("gap_end"), "gap_s",
                    F.col("prev_next_offset").alias("offset_before"),
                    F.col("next_offset").alias("offset_after")))


def positions_from_commits(commits: DataFrame) -> DataFrame:
    """Current position per group partition from a set of distinct commit rows."""
    order = F.struct("committed_at", "next_offset", F.coalesce("member_id", F.lit("")))
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", order).alias("_next"),
        F.max("committed_at").alias("committed_at"),
        F.max_by("member_id", order).alias("member_id"),
        F.max(order).alias("_order"),
        F.count(F.lit(1)).alias("commits"),
    ).select(*GROUP_PARTITION,
             F.when(F.col("_next") == -1, F.lit(None)).otherwise(F.col("_next")).cast("bigint").alias("position"),
             "committed_at", "member_id", "commits", "_order")


def merge_positions(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Merge new distinct commit rows into a positions state.

    Both inputs carry ``_order`` (the winning commit's ordering key) and
    ``commits``; the later commit wins and counts add up.
    """
    if state is None:
        return fresh
    s = state.alias("s")
    f = fresh.alias("f")
    j = s.join(f, GROUP_PARTITION, "full_outer")
    take_new = F.col("s._order").isNull() | (F.col("f._order").isNotNull() & (F.col("f._order") > F.col("s._order")))
    pick = lambda c: F.when(take_new, F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
    return j.select(*GROUP_PARTITION, pick("position"), pick("committed_at"), pick("member_id"),
                    (F.coalesce(F.col("s.commits"), F.lit(0)) + F.coalesce(F.col("f.commits"), F.lit(0))).alias("commits"),
                    pick("_order"))


class PositionsTable:
    """Current committed positions, merged commit batch by commit batch.

    Rows live in hash buckets of (group, topic, partition); a merge rewrites
    only the buckets its commits touch.  A ledger of applied commit rows
    makes a repeated batch change nothing.  It is written last: a batch that
    stops before it is merged again, which loses no commit but can count its
    commits twice.
    """

    BUCKETS = 16

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, sub: str, ddl: str | None = None):
        from topiclake.sources.tables import path_exists
        p = f"{self.path}/{sub}"
        if not path_exists(self.spark, p):
            return None
        return (self.spark.read.schema(ddl) if ddl else self.spark.read).parquet(p)

    def apply(self, commits: DataFrame) -> None:
        from topiclake.schemas import COMMIT_DDL
        fresh = distinct_commits(commits)
        ledger = self._read("ledger", COMMIT_DDL)
        if ledger is not None:
            cond = F.lit(True)
            for c in ledger.columns:
                cond = cond & fresh[c].eqNullSafe(ledger[c])
            fresh = fresh.join(ledger, cond, "left_anti")
        fresh = fresh.checkpoint()
        bucket = F.pmod(F.xxhash64(*GROUP_PARTITION), F.lit(self.BUCKETS)).cast("int")
        new = positions_from_commits(fresh).withColumn("_bucket", bucket)
        old = self._read("rows")
        if old is not None:
            old = old.join(new.select("_bucket").distinct(), "_bucket", "left_semi")
            merged = merge_positions(old.drop("_bucket"), new.drop("_bucket")).withColumn("_bucket", bucket)
        else:
            merged = new
        merged = merged.checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(f"{self.path}/rows")
        fresh.write.mode("append").parquet(f"{self.path}/ledger")

    def current(self) -> DataFrame:
        ddl = ("group_id string, topic string, partition int, position bigint, committed_at timestamp, member_id string, "
               "commits bigint")
        rows = self._read("rows", ddl)
        if rows is None:
            rows = self.spark.createDataFrame([], ddl)
        return rows.select(*GROUP_PARTITION, "position", "committed_at", "member_id", "commits")


# Reference SQL (DuckDB dialect) for the commit reports; the tests compare.
CONSUMER_LAG_SQL = """
WITH c AS (SELECT DISTINCT * FROM group_commits),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                                  ORDER BY committed_at DESC, next_offset DESC) AS rn FROM c)
      WHERE rn = 1)
SELECT l.group_id, l.topic, l."partition", l.next_offset AS position, l.committed_at AS last_commit_at,
       coalesce((SELECT max("offset") + 1 FROM topic_log t WHERE t.topic = l.topic AND t."partition" = l."partition"), 0)
         AS end_offset,
       (SELECT count(*) FROM topic_log t WHERE t.topic = l.topic AND t."partition" = l."partition"
          AND (l.next_offset = -1 OR t."offset" >= l.next_offset)) AS lag
FROM l
"""

COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM group_commits WHERE next_offset <> -1),
l AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at, next_offset) AS prev FROM c)
SELECT group_id, topic, "partition", committed_at, prev AS from_offset, next_offset AS to_offset,
       prev - next_offset AS rewound
FROM l WHERE next_offset < prev
"""

COMMIT_GAPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM group_commits),
l AS (SELECT *, lag(committed_at) OVER w AS prev_at, lag(next_offset) OVER w AS prev_off FROM c
      WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset))
SELECT group_id, topic, "partition", prev_at AS gap_start, committed_at AS gap_end,
       (epoch_us(committed_at) - epoch_us(prev_at)) / 1e6 AS gap_s,
       prev_off AS offset_before, next_offset AS offset_after
FROM l WHERE prev_at IS NOT NULL AND (epoch_us(committed_at) - epoch_us(prev_at)) / 1e6 >= 3600
"""


def offset_index(log: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """A dense index of stored offsets per topic partition, for repeated lag lookups.

    One row per offset range of ``chunk`` between a partition's first and last
    range (empty ranges included): the records before the range and the
    range's sorted offsets.  It is built once and joined to commit positions,
    so a stream of commits never rescans the log.
    """
    recs = log.select("topic", "partition", "offset").withColumn("_c", F.floor(F.col("offset") / chunk))
    per = recs.groupBy("topic", "partition", "_c").agg(F.array_sort(F.collect_list("offset")).alias("_offs"))
    span = per.groupBy("topic", "partition").agg(F.min("_c").alias("_lo"), F.max("_c").alias("_hi"))
    dense = span.select("topic", "partition", F.explode(F.sequence("_lo", "_hi")).alias("_c"))
    full = dense.join(per, ["topic", "partition", "_c"], "left").withColumn(
        "_offs", F.coalesce("_offs", F.array().cast("array<bigint>")))
    earlier = Window.partitionBy("topic", "partition").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    return full.withColumn("_before", F.coalesce(F.sum(F.size("_offs")).over(earlier), F.lit(0)).cast("bigint"))


def lag_from_index(positions: DataFrame, index: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Unread records per row of ``positions`` (topic, partition, position), via an offset index.

    Position -1 (or null) means every stored record is unread.
    """
    bounds = index.groupBy("topic", "partition").agg(
        F.min("_c").alias("_lo"), F.max("_c").alias("_hi"),
        F.max(F.col("_before") + F.size("_offs")).alias("_total"))
    p = positions.join(bounds, ["topic", "partition"], "left")
    pc = F.floor(F.col("position") / chunk)
    p = p.withColumn("_c", F.when(F.col("position") >= 0, F.least(F.greatest(pc, F.col("_lo")), F.col("_hi"))))
    hit = p.join(index.select("topic", "partition", "_c", "_offs", "_before"), ["topic", "partition", "_c"], "left")
    below = (F.col("_before") + F.size(F.filter("_offs", lambda o: o < F.col("position"))))
    lag = (F.when(F.col("_total").isNull(), F.lit(0))
           .when(F.col("position").isNull() | (F.col("position") < 0), F.col("_total"))
           .otherwise(F.col("_total") - below))
    return hit.select(*positions.columns, lag.cast("bigint").alias("lag"))

START_POSITIONS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                          ORDER BY committed_at DESC NULLS LAST, next_offset DESC NULLS LAST,
                                   coalesce(member_id, '') DESC) AS rn
                          FROM group_commits WHERE group_id = 'order-tracker' AND topic = 'orders')
           WHERE rn = 1 AND next_offset >= 0),
b AS (SELECT "partition", min("offset") AS first_offset FROM topic_log WHERE topic = 'orders' GROUP BY ALL)
SELECT coalesce(b."partition", l."partition") AS "partition", coalesce(l.next_offset, b.first_offset) AS start_offset,
       CASE WHEN l.next_offset IS NOT NULL THEN 'committed' ELSE 'earliest' END AS source
FROM b FULL OUTER JOIN l ON b."partition" = l."partition"
"""

COMMITTED_READ_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                          ORDER BY committed_at DESC NULLS LAST, next_offset DESC NULLS LAST,
                                   coalesce(member_id, '') DESC) AS rn
                          FROM group_commits WHERE group_id = 'order-tracker')
           WHERE rn = 1 AND next_offset >= 0)
SELECT t.topic, t."partition", t."offset" FROM topic_log t
JOIN l ON t.topic = l.topic AND t."partition" = l."partition" AND t."offset" >= l.next_offset
"""
