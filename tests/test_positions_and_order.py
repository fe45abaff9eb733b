"""Resuming consumers, reader offsets and the order of JSON members."""

import json
import zlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from topiclake.functions import jsonval as J
from topiclake.operators import groups as G
from topiclake.plans import consumers, producers
from topiclake.schemas import COMMIT_DDL, ENVELOPE
from topiclake.session import job_dir
from topiclake.sources.kafka import reader_options, writer_options

# Made-up JSON texts and what a JavaScript service would store for them.
BODIES = {
    '{"b":1,"a":2}': '{"b":1,"a":2}',
    ' { "z" : [ {"y": 1, "x": ": \\" {"} ] , "a" : null } ': '{"z":[{"y":1,"x":": \\" {"}],"a":null}',
    '{"b":1,"a":2,"b":"\\\\"}': '{"b":"\\\\","a":2}',
    '{"b":null,"a \\"q\\"":2,"b":null}': '{"b":null,"a \\"q\\"":2}',
    "[3, 1]": "[3,1]",
    "{}": "{}",
}


def test_members_keep_their_order(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string").withColumn("v", J.json_value("body"))
    got = {r[0]: r[1] for r in rows.select("body", J.ordered_json(F.col("body"), F.col("v"))).collect()}
    assert got == BODIES


@pytest.mark.parametrize("job", [consumers.food_order_tracker, consumers.purchase_reader, consumers.offset_commit_seek])
def test_second_run_finds_nothing_new(spark, sf001, job):
    root = job_dir(spark, "resume")
    assert job(spark, sf001, root=root).count() > 0
    assert job(spark, sf001, root=root).count() == 0


def test_lines_are_read_once(spark, tmp_path):
    spark.createDataFrame([(None, bytearray(b"x"), "test-topic", 0, o, None) for o in range(5)], ENVELOPE).withColumn(
        "timestamp", F.timestamp_seconds("offset")).write.parquet(f"{tmp_path}/topic_log.parquet")
    spark.createDataFrame([("line-readers", "test-topic", 0, 2, None, None)], COMMIT_DDL).withColumn(
        "committed_at", F.timestamp_seconds(F.lit(9))).write.parquet(f"{tmp_path}/group_commits.parquet")
    root = job_dir(spark, "resume")
    first = consumers.line_reader(spark, str(tmp_path), root=root).select("offset", "n").collect()
    assert sorted(map(tuple, first)) == [(2, 0), (3, 1), (4, 2)]
    assert consumers.line_reader(spark, str(tmp_path), root=root).count() == 0


def test_positions_reach_the_scan(spark, sf001):
    log = spark.read.parquet(f"{sf001}/topic_log.parquet")
    plan = log.where(G.at_or_after([("orders", 0, 5), ("orders", 1, 7), ("orders", 2, 9)]))
    shown = plan._jdf.queryExecution().executedPlan().toString()
    # The plan's text cuts the list of filters short.
    assert "EqualTo(partition,0),GreaterThanOrEqual(offse" in shown.split("PushedFilters")[1]


def test_reader_offsets(spark):
    log = spark.createDataFrame([("t", 10, 4), ("t", 2, 7), ("u", 0, 0)], "topic string, partition int, offset bigint")
    commits = spark.createDataFrame(
        [("g", "t", 2, 3, 1), ("g", "t", 2, 5, 2), ("g", "t", 2, 5, 2), ("g", "t", 11, 9, 1), ("h", "u", 0, 1, 1),
         ("h", "u", 0, -1, 2), ("h", "gone", 0, -1, 2)],
        "group_id string, topic string, partition int, next_offset bigint, s int").select(
        "group_id", "topic", "partition", "next_offset", F.timestamp_seconds("s").alias("committed_at"),
        F.lit(None).cast("string").alias("member_id"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in G.reader_offsets(log, commits).collect()}
    assert got == {
        ("g", "t"): ('{"t":{"2":5,"10":-2,"11":9}}', '{"t":{"2":8,"10":5,"11":9}}'),
        ("h", "u"): ('{"u":{"0":-2}}', '{"u":{"0":1}}'),
        ("h", "gone"): ('{"gone":{"0":-2}}', '{"gone":{"0":0}}')}
    latest = G.reader_offsets(log, commits, "latest").where("topic = 'u'").first()
    assert json.loads(latest["starting_offsets"]) == {"u": {"0": -1}}


def test_kafka_options():
    """No broker is used: only the options are compared."""
    assert reader_options("b:9092", "orders", '{"orders":{"0":5}}', "latest") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "orders", "startingOffsets": '{"orders":{"0":5}}',
        "endingOffsets": "latest", "failOnDataLoss": "true"}
    assert "endingOffsets" not in reader_options("b:9092", "orders")
    assert writer_options("b:9092", "orders", "zstd")["kafka.compression.type"] == "zstd"
    with pytest.raises(ValueError):
        writer_options("b:9092", "orders", "brotli")


def test_generated_purchases(spark, sf001):
    ends = {r[0]: r[1] for r in G.partition_bounds(spark.read.parquet(f"{sf001}/topic_log.parquet"), "purchases")
            .select("partition", "end_offset").collect()}
    few, many = ([r.asDict() for r in producers.purchases_generate(spark, sf001, n).orderBy("n").collect()] for n in (10, 300))
    assert few == many[:10] and [r["n"] for r in many] == list(range(300))
    for r in many:
        part = zlib.crc32(r["key"].encode()) % 6
        assert (r["partition"], r["offset"]) == (part, ends.get(part, 0))
        ends[part] = ends.get(part, 0) + 1
    assert len({(r["key"], r["value"]) for r in many}) == 30


def test_commit_batches_are_cut_at_the_middle_of_the_time_span(spark, tmp_path, monkeypatch):
    """Finding it takes two values of the whole table, not the order of all commit times."""
    commits = spark.createDataFrame([("g", "t", 0, m, m, "a") for m in (0, 1, 2, 100)],
                                    "group_id string, topic string, partition int, next_offset long, m long, member_id string")
    commits.withColumn("committed_at", F.timestamp_seconds("m")).drop("m").write.parquet(f"{tmp_path}/group_commits.parquet")
    sizes, apply = [], G.PositionsTable.apply
    monkeypatch.setattr(G.PositionsTable, "apply", lambda self, rows: (sizes.append(rows.count()), apply(self, rows)))
    assert consumers.commit_positions_merge(spark, str(tmp_path)).first()[3] == 100
    assert sizes == [3, 1]


def test_repeated_commits_change_no_position(spark, sf001, tmp_path):
    commits = spark.read.parquet(f"{sf001}/group_commits.parquet").select(*[f.split()[0] for f in COMMIT_DDL.split(", ")])
    table = G.PositionsTable(spark, str(tmp_path))
    table.apply(commits)
    once = spark_rows(table.current())
    table.apply(commits)
    assert spark_rows(table.current()) == once and len(once) > 3
