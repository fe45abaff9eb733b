"""Jobs compared with plain-Python versions on the sf0.01 tables and the odd copy."""

import json
import os
from collections import defaultdict

import pytest

from tests import brute as B
from tests.helpers import rows_of, spark_rows
from topiclake.plans import consumers, deliveries, log_reports, producers, services
from topiclake.schemas import ORDER, TOPIC_SCHEMAS

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(folder):
    return B.load(folder, "topic_log")


@pytest.fixture(scope="module")
def commits(folder):
    return B.load(folder, "group_commits")


def test_json_decode(spark, folder, log):
    want = []
    for r in log:
        if r["topic"] != "orders":
            continue
        o = B.json_object(r["value"])
        vals = [B.int_member(o, k) if t == "integer" else B.string_member(o, k) for k, t in ORDER.items()]
        want.append((r["partition"], r["offset"], o is not None, *vals))
    assert spark_rows(consumers.json_decode(spark, folder)) == rows_of(want)


def test_error_policy(spark, folder, log):
    want = [(r["topic"], r["partition"], r["offset"], B.error_class(r["value"], TOPIC_SCHEMAS[r["topic"]]))
            for r in log if r["topic"] in TOPIC_SCHEMAS]
    assert spark_rows(consumers.error_policy(spark, folder)) == rows_of(want)


def test_food_order_tracker(spark, folder, log, commits):
    want = []
    for r in B.group_read(log, commits, "order-tracker", "orders"):
        o = B.json_object(r["value"])
        if o is not None:
            want.append((r["partition"], r["offset"], B.string_member(o, "order_id"), B.string_member(o, "user"),
                         B.string_member(o, "item"), B.int_member(o, "quantity")))
    assert spark_rows(consumers.food_order_tracker(spark, folder)) == rows_of(want)


def test_post_reader(spark, folder, log):
    want = []
    for r in log:
        if r["topic"] != "my_test_topic":
            continue
        t = B.utf8(r["value"])
        ok, v = B.json_value(t) if t is not None else (False, None)
        if ok:
            o = v if isinstance(v, dict) else None
            want.append((r["partition"], r["offset"], *[B.string_member(o, k) for k in ("author", "content", "created_at")]))
    assert spark_rows(consumers.post_reader(spark, folder)) == rows_of(want)


def test_purchase_reader(spark, folder, log, commits):
    want = []
    for r in B.group_read(log, commits, "purchase-loader", "purchases"):
        k, v = B.replace_decode(r["key"]), B.replace_decode(r["value"])
        want.append((r["partition"], r["offset"], k, v,
                     f"Consumed event from topic purchases: key = {k or ''} value = {v or ''}"))
    assert spark_rows(consumers.purchase_reader(spark, folder)) == rows_of(want)


def test_line_reader(spark, folder, log, commits):
    read = sorted(B.group_read(log, commits, "line-readers", "test-topic"), key=lambda r: (r["partition"], r["offset"]))
    want = []
    for n, r in enumerate(read):
        lines = [f"Received message #{n}", "  Topic: test-topic", f"  Partition: {r['partition']}",
                 f"  Offset: {r['offset']}"]
        if r["key"] is not None:
            lines.append("  Key: " + B.replace_decode(r["key"]))
        if r["value"] is not None:
            lines.append("  Payload: " + B.replace_decode(r["value"]))
        want.append((r["partition"], r["offset"], n, "\n".join(lines)))
    assert spark_rows(consumers.line_reader(spark, folder)) == rows_of(want)


def _chat_ranges(commits):
    rng = {}
    for c in {tuple(c.values()): c for c in commits}.values():
        if c["group_id"] and c["group_id"].startswith("chat-") and c["topic"] == "chat-room" and c["partition"] == 0 \
                and c["next_offset"] >= 0:
            lo, hi, j, l, n = rng.get(c["group_id"], (c["next_offset"], c["next_offset"], c["committed_at"],
                                                      c["committed_at"], 0))
            rng[c["group_id"]] = (min(lo, c["next_offset"]), max(hi, c["next_offset"]), min(j, c["committed_at"]),
                                  max(l, c["committed_at"]), n + 1)
    return rng


def _js(o, k):
    if k not in o:
        return "undefined"
    v = o[k]
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def test_chat_feed_and_sessions(spark, folder, log, commits):
    rng = _chat_ranges(commits)
    chat = [r for r in log if r["topic"] == "chat-room" and r["partition"] == 0]
    feed = []
    for g, (lo, hi, *_rest) in rng.items():
        for r in chat:
            o = B.json_object(r["value"])
            if lo <= r["offset"] < hi and o is not None:
                feed.append((g, r["offset"], _js(o, "user") + ": " + _js(o, "message")))
    assert spark_rows(consumers.chat_feed(spark, folder)) == rows_of(feed)
    sessions = [(g, j, l, lo, hi, sum(1 for r in chat if lo <= r["offset"] < hi), n)
                for g, (lo, hi, j, l, n) in rng.items()]
    assert spark_rows(consumers.chat_sessions(spark, folder)) == rows_of(sessions)


def test_partition_keyless(spark, folder, log):
    want = []
    by_topic = defaultdict(list)
    for r in log:
        if r["key"] is None:
            by_topic[r["topic"]].append(r)
    for t, rs in by_topic.items():
        for seq, r in enumerate(sorted(rs, key=lambda r: (r["partition"], r["offset"]))):
            want.append((t, r["partition"], r["offset"], seq, seq % 3))
    assert spark_rows(log_reports.partition_keyless(spark, folder)) == rows_of(want)


@pytest.fixture(scope="module")
def sends(folder):
    return B.load(folder, "send_log")


def test_send_chains(spark, folder, sends):
    ch, _ = B.chains(sends)
    want = [(a, root, d, size) for a, (root, d, size) in ch.items()]
    assert spark_rows(deliveries.send_chains(spark, folder)) == rows_of(want)


def test_delivery_audit_and_outcomes(spark, folder, sends, log):
    ch, att = B.chains(sends)
    stored = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in log}
    members = defaultdict(list)
    for a, (root, _, _) in ch.items():
        members[root].append(att[a])
    audit, summary = [], defaultdict(lambda: [0, 0, 0, 0, defaultdict(int)])
    for root, ms in members.items():
        delivered = any(m["error"] is None and m["partition"] is not None and m["offset"] is not None
                        and stored.get((m["topic"], m["partition"], m["offset"])) == (m["key"], m["value"]) for m in ms)
        if not delivered:
            last = max(ms, key=lambda m: (m["sent_at"], m["attempt_id"]))
            audit.append((root, att[root]["client_id"], att[root]["topic"], len(ms), last["error"]))
        s = summary[(att[root]["client_id"], att[root]["topic"])]
        s[0] += len(ms)
        s[1] += 1
        s[2] += any(m["error"] is None and m["offset"] is not None for m in ms)
        s[3] += sum(1 for m in ms if m["retry_of"] is not None)
        for m in ms:
            if m["error"] is not None:
                s[4][m["error"]] += 1
    assert spark_rows(deliveries.delivery_audit(spark, folder)) == rows_of(audit)
    got = {(r["client_id"], r["topic"]): (r["attempts"], r["messages"], r["delivered"], r["failed"], r["retries"],
                                          dict(r["errors"])) for r in deliveries.send_outcome_summary(spark, folder).collect()}
    want = {k: (a, m, d, m - d, rt, dict(e)) for k, (a, m, d, rt, e) in summary.items()}
    assert got == want


def test_delivery_report_lines(spark, folder, sends):
    def line(s):
        k = repr(s["key"]) if s["key"] is not None else "None"
        v = repr(s["value"]) if s["value"] is not None else "None"
        if s["error"] is None:
            return f"Order {k}:{v} successfully produced to {s['topic']} [{s['partition']}] at offset {s['offset']}"
        return f"Delivery failed for Order {k}: {s['error']}"
    assert spark_rows(deliveries.delivery_report_lines(spark, folder)) == rows_of([(s["attempt_id"], line(s)) for s in sends])


def test_order_request_retries(spark, folder):
    req = sorted(B.load(folder, "order_requests"), key=lambda r: (r["received_at"], r["request_id"]))
    last, want = {}, []
    for r in req:
        if r["body"]:
            p = last.get(r["body"])
            if p is not None:
                gap = (r["received_at"] - p["received_at"]) // __import__("datetime").timedelta(microseconds=1)
                if gap <= 10_000_000:
                    want.append((r["request_id"], p["request_id"], gap))
            last[r["body"]] = r
    assert spark_rows(services.order_request_retries(spark, folder)) == rows_of(want)


def test_line_file_dedupe_and_console_lines(spark, folder):
    import re
    files = sorted(B.load(folder, "line_files"), key=lambda f: (f["written_at"], f["file_id"]))
    first, count = {}, defaultdict(int)
    for f in files:
        first.setdefault(f["content"], f["file_id"])
        count[f["content"]] += 1
    want = [(f["file_id"], first[f["content"]], count[f["content"]]) for f in files]
    assert spark_rows(producers.line_file_dedupe(spark, folder)) == rows_of(want)
    lines = []
    for f in files:
        c = f["content"]
        parts = re.split(r"\r\n|\n|\r", c) if c else []
        if c and re.search(r"(\r\n|\n|\r)$", c):
            parts = parts[:-1]
        lines += [(f["file_id"], i, s) for i, s in enumerate(parts)]
    got = producers.console_publish(spark, folder).collect()
    assert rows_of([(r["file_id"], r["line_no"], r["value"]) for r in got]) == rows_of(lines)
    order = {(f, i): n for n, (f, i, _) in enumerate(lines)}
    for p in range(3):
        mine = sorted((r["offset"], order[(r["file_id"], r["line_no"])]) for r in got if r["partition"] == p)
        assert [o for o, _ in mine] == list(range(len(mine)))
        assert [n for _, n in mine] == sorted(n for _, n in mine)


def test_catalog_products(spark, folder):
    snaps = B.load(folder, "catalog_snapshots")
    import re
    want = []
    for s in snaps:
        if s["service"] != "product-service" or s["status"] != 200:
            continue
        ok, arr = B.json_value(s["body"])
        if not ok or not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            if not isinstance(e, dict):
                continue
            price = e.get("price")
            if isinstance(price, bool) or not isinstance(price, (int, float, str)):
                price = None
            elif isinstance(price, str):
                price = float(price) if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", price) else None
            else:
                price = float(price)
            want.append((s["snapshot_id"], s["fetched_at"], pos, B.string_member(e, "id"), B.string_member(e, "name"),
                         price))
    assert spark_rows(services.catalog_products(spark, folder)) == rows_of(want)


def test_record_handler_matches_chat_lines(spark, folder, log):
    want = []
    for r in log:
        o = B.json_object(r["value"]) if r["topic"] == "chat-room" else None
        if o is not None:
            want.append((r["partition"], r["offset"], _js(o, "user") + ": " + _js(o, "message")))
    assert spark_rows(consumers.record_handler(spark, folder)) == rows_of(want)


def test_custom_serde_round_trip(spark, folder):
    got = producers.custom_serde(spark, folder).collect()
    assert len(got) == len(B.load(folder, "events")) and all(r["same"] for r in got)
    for r in got[:50]:
        assert json.loads(bytes(r["value"]).decode()) == {"author": r["author"], "content": r["content"],
                                                          "created_at": r["created_at"]}
