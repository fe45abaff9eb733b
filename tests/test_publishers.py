"""Publishing jobs: placement, offsets, payload round trips and appends."""

import json
import os
import zlib
from collections import defaultdict

import pytest

from tests import brute as B
from topiclake.plans import producers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return B.load(folder, "events")


@pytest.fixture(scope="module")
def events(rows):
    by_id = defaultdict(list)
    for e in rows:
        by_id[e["event_id"]].append(e)
    return by_id


def _multiset(xs):
    return sorted(xs, key=lambda t: tuple((x is None, str(x)) for x in t))


def _dense_rising(rows, order):
    by_part = defaultdict(list)
    for r in rows:
        by_part[r["partition"]].append(r)
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rs] == list(range(len(rs)))
        keys = [order(r) for r in rs]
        assert keys == sorted(keys)


def test_purchase_events_roundtrip(spark, folder, rows):
    parts = defaultdict(list)
    for e in [e for e in rows if e["event_type"] == "purchase"]:
        p = zlib.crc32(str(e["user_id"]).encode()) % 3 if e["user_id"] is not None else e["event_id"] % 3
        parts[p].append(e)
    want = {p: (len(es), len(es), len({e["user_id"] for e in es if e["user_id"] is not None}),
                max(e["event_id"] for e in es)) for p, es in parts.items()}
    got = {r["partition"]: (r["messages"], r["end_offset"], r["users"], r["last_event_id"])
           for r in producers.purchase_events_roundtrip(spark, folder).collect()}
    assert got == want


def test_food_order_publish(spark, folder, rows):
    got = producers.food_order_publish(spark, folder).collect()
    _dense_rising(got, lambda r: r["event_id"])
    assert _multiset((r["event_id"], r["user"], r["item"], r["quantity"]) for r in got) == _multiset(
        (e["event_id"], None if e["user_id"] is None else str(e["user_id"]), e["event_type"], 1) for e in rows)
    ids = {}
    for r in got:
        assert ids.setdefault(r["event_id"], r["order_id"]) == r["order_id"]
    assert len(set(ids.values())) == len(ids)
    again = {r["event_id"]: r["order_id"] for r in producers.food_order_publish(spark, folder).collect()}
    assert again == ids


def test_post_publish(spark, folder, rows):
    got = producers.post_publish(spark, folder).collect()
    _dense_rising(got, lambda r: r["event_id"])
    assert _multiset((r["event_id"], r["author"], r["content"], r["created_at"]) for r in got) == _multiset(
        (e["event_id"], None if e["user_id"] is None else str(e["user_id"]), e["event_type"],
         None if e["ts"] is None else e["ts"].strftime("%Y-%m-%dT%H:%M:%S")) for e in rows)


def test_topic_publish_continues_offsets(spark, folder, events):
    log = B.load(folder, "topic_log")
    end = defaultdict(int)
    for r in log:
        if r["topic"] == "purchases":
            end[r["partition"]] = max(end[r["partition"]], r["offset"] + 1)
    got = producers.topic_publish(spark, folder).collect()
    want = []
    for es in events.values():
        for e in es:
            if e["event_type"] == "purchase":
                key = None if e["user_id"] is None else str(e["user_id"])
                want.append((e["event_id"], key, zlib.crc32(key.encode()) % 6 if key is not None else e["event_id"] % 6))
    assert _multiset((r["event_id"], r["key"], r["partition"]) for r in got) == _multiset(want)
    by_part = defaultdict(list)
    for r in got:
        by_part[r["partition"]].append(r)
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rs] == list(range(end[p], end[p] + len(rs)))
        assert [r["event_id"] for r in rs] == sorted(r["event_id"] for r in rs)


def test_line_publish(spark, folder):
    log = B.load(folder, "topic_log")
    start = max([r["offset"] + 1 for r in log if r["topic"] == "test-topic" and r["partition"] == 0], default=0)
    files = sorted(B.load(folder, "line_files"), key=lambda f: (f["written_at"], f["file_id"]))
    want, off = [], start
    for f in files:
        parts = f["content"].split("\n")
        if f["content"].endswith("\n"):
            parts = parts[:-1]
        kept = [x for x in parts if len(x) > 0] if f["content"] else []
        for n, line in enumerate(kept):
            want.append((f["file_id"], n, str(n), line, off, f"Queued message #{n}: {line}"))
            off += 1
    got = sorted(tuple(r) for r in producers.line_publish(spark, folder).collect())
    assert got == sorted(want)


def test_chat_publish(spark, folder):
    conv = B.load(folder, "conversations")
    got = producers.chat_publish(spark, folder).collect()
    assert sorted(r["offset"] for r in got) == list(range(len(conv)))
    ordered = sorted(got, key=lambda r: r["offset"])
    keys = [(r["conv_id"], r["turn"] is not None, r["turn"] or 0) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2]))
    want = _multiset((c["conv_id"], c["turn"], c["role"], c["text"]) for c in conv)
    assert _multiset((r["conv_id"], r["turn"], r["user"], r["message"]) for r in got) == want
    for r in got:
        assert r["rendered"] == (None if r["user"] is None or r["message"] is None else f"{r['user']}: {r['message']}")


def test_json_encode_round_trip(spark, folder, rows):
    got = producers.json_encode(spark, folder).collect()
    decoded = []
    for r in got:
        d = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(d) == {"event_id", "ts", "user_id", "event_type", "value", "props"}
        assert d["event_id"] == r["event_id"]
        decoded.append((d["event_id"], d["ts"], d["user_id"], d["event_type"], d["value"], d["props"]))
    want = [(e["event_id"], None if e["ts"] is None else e["ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ"), e["user_id"],
             e["event_type"], e["value"], e["props"]) for e in rows]
    assert _multiset(decoded) == _multiset(want)
