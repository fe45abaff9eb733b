"""Publishing all landed data in one write, counted against plain Python."""

import os
import zlib
from collections import defaultdict

import pytest

from tests.brute import load
from topiclake.operators import intake
from topiclake.plans import producers, services


def filled(text):
    lines = text.split("\n")
    return lines[:-1] if lines[-1] == "" else lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_item_is_accounted_for(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    account = {r.topic: tuple(r)[1:] for r in producers.publish_counts(spark, folder, str(tmp_path)).collect()}
    events, lines = load(folder, "events"), [s for f in load(folder, "line_files") for s in filled(f["content"])]
    bought = [e for e in events if e["event_type"] == "purchase"]
    orders = services.shop_order_intake(spark, folder).collect()
    turns, bad, empty = len(load(folder, "conversations")), sum(not r.accepted for r in orders), lines.count("")
    named = sum(e["user_id"] is not None for e in bought)
    good, full = len(orders) - bad, len(lines) - empty
    assert account == {
        "orders": (len(orders), bad, good, good, 0), "test-topic": (len(lines), empty, full, full, full),
        "chat-room": (turns, 0, turns, turns, 0), "my_test_topic": (len(events), 0, len(events), len(events), 0),
        "purchases": (len(bought), 0, len(bought), len(bought), named)}

    log = intake.landed_log(spark, str(tmp_path)).collect()
    places = defaultdict(list)
    for r in log:
        places[r.topic, r.partition].append(r.offset)
        assert r.topic != "purchases" or r.key is None or r.partition == zlib.crc32(r.key) % 6
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
    assert {p for t, p in places if t != "my_test_topic" and t != "purchases"} == {0}
    stored = {r.offset: r.value.decode() for r in log if r.topic == "orders"}
    assert stored == {r.offset: r.value for r in orders if r.accepted}
    in_order = [s for f in sorted(load(folder, "line_files"), key=lambda f: (f["written_at"], f["file_id"])) for s in filled(f["content"]) if s]
    assert [r.value.decode() for r in sorted((r for r in log if r.topic == "test-topic"), key=lambda r: r.offset)] == in_order
    rejected = spark.read.parquet(f"{tmp_path}/run-*/rejected").collect()
    assert {(r.topic, r.request_id) for r in rejected} == {("orders", r.request_id) for r in orders if not r.accepted}


def test_a_run_that_failed_is_repeated_once(spark, data_root, tmp_path, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    append = intake.TopicStore.append

    def stopped(*args):
        append(*args)
        raise RuntimeError("stopped behind the write")
    monkeypatch.setattr(intake.TopicStore, "append", stopped)
    with pytest.raises(RuntimeError):
        producers.publish_counts(spark, folder, root)
    monkeypatch.undo()
    first = sorted(producers.publish_counts(spark, folder, root).collect())
    total = intake.landed_log(spark, root).count()
    assert sorted(producers.publish_counts(spark, folder, root).collect()) == first
    assert intake.landed_log(spark, root).count() == total == sum(r.stored for r in first)
