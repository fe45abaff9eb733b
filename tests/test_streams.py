"""Streaming jobs end equal to the batch jobs over the same tables, also across stops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, spark_rows
from topiclake.operators import groups
from topiclake.plans import consumers, log_reports, services, streams
from topiclake.schemas import ENVELOPE
from topiclake.sources.tables import read_log
from topiclake.streaming.publish import StreamedTopic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_log_streams_match_batch_jobs(spark, folder):
    log = read_log(spark, folder)
    assert spark_rows(streams.topic_subscribe(spark, folder)) == spark_rows(log.where("topic = 'orders'"))
    assert spark_rows(streams.topic_archive(spark, folder)) == spark_rows(log.selectExpr("*", "to_date(timestamp) AS day"))
    totals = log_reports.message_totals(spark, folder).select("topic", "records", "with_value")
    assert spark_rows(streams.stream_message_totals(spark, folder)) == spark_rows(totals)
    assert streams.stream_dedupe(spark, folder).count() == log_reports.retry_dedupe(spark, folder).count()
    assert spark_rows(streams.stream_error_quarantine(spark, folder)) == spark_rows(consumers.error_policy(spark, folder))


def test_joined_streams_match_batch_jobs(spark, folder):
    assert spark_rows(streams.stream_order_enrich(spark, folder)) == spark_rows(services.order_enrich(spark, folder))
    lag = consumers.consumer_lag(spark, folder).select("group_id", "topic", "partition", "position", "lag")
    assert spark_rows(streams.stream_consumer_lag(spark, folder)) == spark_rows(lag)


def test_a_log_in_many_files_arrives_in_order(spark, tmp_path):
    rows = [(None, b"%d" % i, "orders", i % 3, i // 3, dt.datetime(2026, 3, 1)) for i in range(3000)]
    spark.createDataFrame(rows, ENVELOPE).repartition(8, "value").write.parquet(f"{tmp_path}/topic_log.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = streams.topic_subscribe(spark, str(tmp_path), root=f"{tmp_path}/out")
    assert found.count() == 3000
    last = {}
    for path in sorted(f for d, _, files in sorted(os.walk(f"{tmp_path}/out/sink")) for f in (os.path.join(d, x) for x in files)
                       if f.endswith(".parquet")):
        for r in spark.read.parquet(path).select("partition", "offset").collect():
            assert r.offset == last.get(r.partition, -1) + 1
            last[r.partition] = r.offset


def _requests(spark, path, first, last):
    rows = [(i, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=i // 2), "POST", "/orders", "application/json; charset=utf-8",
             "{broken" if i % 5 == 4 else '{"productId": "%d", "userId": 7, "quantity": %s}' % (i, ["2", "2.0", "2.5", "1e2"][i % 4]))
            for i in range(first, last)]
    spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, path string, content_type string, body string"
                          ).write.mode("append").parquet(f"{path}/order_requests.parquet")


@pytest.mark.parametrize("before", [True, False])
def test_a_stop_between_writes_neither_loses_nor_repeats_orders(spark, tmp_path, monkeypatch, before):
    path, enter = str(tmp_path), StreamedTopic.enter

    def stopped(self, batch_id, ends):
        if not before:
            enter(self, batch_id, ends)
        raise RuntimeError("stopped")

    for first, last in ((0, 40), (40, 75)):
        _requests(spark, path, first, last)
        with monkeypatch.context() as patch:
            patch.setattr(StreamedTopic, "enter", stopped)
            with pytest.raises(Exception, match="stopped"):
                streams.stream_order_publish(spark, path, f"{path}/out")
    for _ in range(2):
        found = sorted(streams.stream_order_publish(spark, path, f"{path}/out").collect(), key=lambda r: r.offset)
    accepted = [i for i in range(75) if i % 5 != 4]
    assert [r.request_id for r in found] == accepted and [r.offset for r in found] == list(range(len(accepted)))
    assert [r.quantity for r in found] == [[2, 2, None, 100][i % 4] for i in accepted]
    assert {(r.product_id, r.user_id) for r in found} == {(str(i), None) for i in accepted}
    assert spark.read.parquet(f"{path}/out/rejected").where("reason = 'malformed_json'").count() == 15


def test_stored_requests_are_published_as_by_the_batch_job(spark, folder):
    intake = services.shop_order_intake(spark, folder).where("accepted").select("request_id", "offset")
    assert spark_rows(streams.stream_order_publish(spark, folder).select("request_id", "offset")) == spark_rows(intake)


def test_handler_lines_match_the_chat_feed(spark, folder):
    found = {(r.partition, r.offset): (r.line, r.failed) for r in streams.stream_record_handler(spark, folder).collect()}
    log = read_log(spark, folder).where("topic = 'chat-room'").collect()
    assert set(found) == {(r.partition, r.offset) for r in log}
    assert all((line is None) == failed for line, failed in found.values())
    for r in consumers.chat_feed(spark, folder).collect():
        assert found[0, r.offset] == (r.line, False)


def test_handler_gets_records_in_order_and_failures_stay_apart(spark, tmp_path):
    def count(record, seen={}):
        before = seen.get(record["partition"], -1)
        seen[record["partition"]] = record["offset"]
        if record["offset"] % 10 == 3:
            raise ValueError("three")
        return str(record["offset"] > before)

    rows = [(None, None, "chat-room", i % 2, i // 2, dt.datetime(2026, 3, 1)) for i in range(200)]
    spark.createDataFrame(rows, ENVELOPE).repartition(5, "offset").write.parquet(f"{tmp_path}/topic_log.parquet")
    for _ in range(2):
        found = streams.stream_record_handler(spark, str(tmp_path), count, f"{tmp_path}/out")
    assert rows_of(map(tuple, found.collect())) == rows_of(
        (i % 2, i // 2, None if i // 2 % 10 == 3 else "True", i // 2 % 10 == 3) for i in range(200))
    failed = spark.read.parquet(f"{tmp_path}/out/failed")
    assert failed.count() == 20 and {r.error for r in failed.collect()} == {"ValueError: three"}


def test_a_running_group_commits_as_it_reads(spark, folder, tmp_path, monkeypatch):
    from topiclake.streaming import commits
    log, root, real, calls = read_log(spark, folder), str(tmp_path), commits.F.timestamp_micros, []

    def stops(column):
        calls.append(column)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(column)

    with monkeypatch.context() as patch:
        patch.setattr(commits.F, "timestamp_micros", stops)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_commits(spark, folder, root=root)
    halfway = spark.read.parquet(f"{root}/commits").count()
    for _ in range(2):
        found = streams.stream_commits(spark, folder, root=root)
    new = spark.read.parquet(f"{root}/commits")
    assert 0 < halfway < new.count()
    for p in {r.partition for r in new.collect()}:
        offsets = [r.next_offset for r in new.where(F.col("partition") == p).orderBy("committed_at").collect()]
        assert offsets == sorted(offsets)
    start = {r.partition: r.start_offset for r in consumers.start_position(spark, folder).collect()}
    want = {}
    for r in log.where("topic = 'orders'").select("partition", "offset").collect():
        want.setdefault(r.partition, [0, 0])
        want[r.partition][0] += r.offset >= start[r.partition]
        want[r.partition][1] = max(want[r.partition][1], r.offset + 1)
    assert {r.partition: (r.start_offset, r.consumed, r.position) for r in found.collect()} == {
        p: (start[p], n, max(end, start[p])) for p, (n, end) in want.items()}
    old = spark.read.parquet(f"{folder}/group_commits.parquet").select(*new.columns[:6])
    lag = groups.consumer_lag(log, old.unionByName(new.select(*old.columns)))
    assert lag.where("group_id = 'order-tracker' and topic = 'orders' and lag > 0").isEmpty()
