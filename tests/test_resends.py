"""Messages that never reached the log are sent once more, behind what is stored."""

import datetime as dt
import os
import zlib
from collections import defaultdict

import pytest

from tests.brute import load
from topiclake.operators import sends
from topiclake.plans import deliveries
from topiclake.session import checkpoint_root
from topiclake.sources.store import TopicStore


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_undelivered_messages_are_appended_once(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    roots = {r["attempt_id"]: r for r in load(folder, "send_log")}
    width, ends = defaultdict(lambda: 1), defaultdict(int)
    for r in load(folder, "topic_log"):
        width[r["topic"]] = max(width[r["topic"]], r["partition"] + 1)
        ends[r["topic"], r["partition"]] = max(ends[r["topic"], r["partition"]], r["offset"] + 1)
    sent = sorted(deliveries.resend_undelivered(spark, folder, str(tmp_path)).collect())
    assert [r.root_attempt_id for r in sent] == sorted(r.root_attempt_id for r in deliveries.delivery_audit(spark, folder).collect())
    for r in sent:
        root = roots[r.root_attempt_id]
        assert (r.topic, r.key, r.value) == (root["topic"], root["key"], root["value"])
        assert r.offset == ends[r.topic, r.partition]
        ends[r.topic, r.partition] += 1
        assert r.partition == zlib.crc32(r.key) % width[r.topic] if r.key is not None else r.partition < width[r.topic]
    assert sum(r["count"] for r in spark.read.parquet(f"{tmp_path}/sent_again").collect()) == len(sent)


def test_messages_are_looked_up_once(spark, tmp_path):
    """Finding them compares all that was sent with the log; the messages are made up for the test."""
    checkpoint_root(spark)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(i, "t", None, b"v%d" % i) for i in range(40)]
    schema = "root_attempt_id bigint, topic string, key binary, value binary"
    messages = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    sent = sends.send_again(messages, TopicStore(spark, str(tmp_path)), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted((r.root_attempt_id, r.offset, bytes(r.value)) for r in sent.collect()) == [(i, i, v) for i, _, _, v in rows]
    assert seen.value == 40
