"""More jobs compared with plain-Python versions: catalogs, shop, metrics, publishers, sketches."""

import datetime as dt
import math
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import brute as B
from tests.helpers import rows_of, spark_rows
from topiclake.plans import consumers, deliveries, log_reports, producers, services

SCALES = ["sf0.01", "odd"]
PLAIN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(folder):
    return B.load(folder, "topic_log")


def _catalog(folder, service, fields):
    rows, valid = [], []
    for s in sorted(B.load(folder, "catalog_snapshots"), key=lambda s: (s["fetched_at"], s["snapshot_id"])):
        if s["service"] != service or s["status"] != 200:
            continue
        ok, arr = B.json_value(s["body"])
        if not ok or not isinstance(arr, list):
            continue
        valid.append(s)
        listed = {}
        for pos, e in enumerate(arr):
            if isinstance(e, dict) and isinstance(e.get("id"), str):
                vals = {}
                for f in fields:
                    v = e.get(f)
                    if f == "price":
                        if isinstance(v, str):
                            v = float(v) if re.fullmatch(PLAIN, v) else None
                        elif isinstance(v, bool) or not isinstance(v, (int, float)):
                            v = None
                        else:
                            v = float(v)
                    else:
                        v = v if isinstance(v, str) else None
                    vals[f] = v
                listed[e["id"]] = vals
        rows.append((s, listed))
    return rows


def test_product_upsert_and_history(spark, folder):
    snaps = _catalog(folder, "product-service", ["name", "price"])
    state, hist = {}, defaultdict(list)
    for i, (s, listed) in enumerate(snaps):
        for pid, vals in listed.items():
            st = state.get(pid)
            state[pid] = (vals["name"], vals["price"], st[2] if st else s["fetched_at"], s["fetched_at"])
        for pid in set(listed) | set(hist):
            h = hist[pid]
            open_ = h and h[-1][3] is None
            if pid in listed:
                price = listed[pid]["price"]
                if open_ and h[-1][1] == price and (h[-1][1] is not None or price is None) and h[-1][4] == i - 1:
                    h[-1][4] = i
                    continue
                if open_:
                    h[-1][3] = s["fetched_at"]
                h.append([pid, price, s["fetched_at"], None, i])
            elif open_:
                h[-1][3] = s["fetched_at"]
    latest = snaps[-1][0]["fetched_at"] if snaps else None
    want = [(pid, n, p, f, l, l < latest) for pid, (n, p, f, l) in state.items()]
    assert spark_rows(services.product_catalog_upsert(spark, folder)) == rows_of(want)
    periods = [(pid, price, frm, to) for h in hist.values() for pid, price, frm, to, _ in h]
    assert spark_rows(services.product_price_history(spark, folder)) == rows_of(periods)


def test_user_directory(spark, folder):
    snaps = _catalog(folder, "user-service", ["name"])
    state = {}
    for s, listed in snaps:
        for uid, vals in listed.items():
            st = state.get(uid)
            names = (st[4] if st else set()) | {vals["name"]}
            state[uid] = (vals["name"], st[1] if st else s["fetched_at"], s["fetched_at"], None, names)
    latest = snaps[-1][0]["fetched_at"] if snaps else None
    want = [(u, n, f, l, l < latest, len(ns) > 1) for u, (n, f, l, _, ns) in state.items()]
    assert spark_rows(services.user_directory_upsert(spark, folder)) == rows_of(want)


def _as_of(snaps, ts):
    best = None
    for s, listed in snaps:
        if s["fetched_at"] <= ts:
            best = listed
    return best or {}


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None or not isinstance(v, (int, float)):
        return None
    return str(v)


def _orders(folder, log):
    products = _catalog(folder, "product-service", ["name", "price"])
    users = _catalog(folder, "user-service", ["name"])
    out = []
    for r in log:
        if r["topic"] != "orders":
            continue
        o = B.json_object(r["value"])
        if o is None or ("productId" not in o and "userId" not in o):
            continue
        pid, uid, q = _text(o.get("productId")), _text(o.get("userId")), B.int_member(o, "quantity")
        p = _as_of(products, r["timestamp"]).get(pid, {})
        u = _as_of(users, r["timestamp"]).get(uid, {})
        price = p.get("price")
        total = None
        if price is not None and q is not None:
            total = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) * q
            total = total if abs(total) < Decimal(10) ** 16 else None
        out.append((r, pid, uid, q, p.get("name"), price, u.get("name"), total))
    return out


def test_order_enrich_and_revenue(spark, folder, log):
    orders = _orders(folder, log)
    want = [(r["partition"], r["offset"], pid, uid, q, pn, pr, un, tot) for r, pid, uid, q, pn, pr, un, tot in orders]
    assert spark_rows(services.order_enrich(spark, folder)) == rows_of(want)
    kept = {}
    for r in log:
        if r["topic"] == "orders":
            k = (r["partition"], r["key"], r["value"], r["timestamp"])
            kept[k] = min(kept.get(k, r["offset"]), r["offset"])
    keep = {(k[0], o) for k, o in kept.items()}
    days = defaultdict(lambda: [None, 0, 0, Decimal(0), 0])
    for r, pid, uid, q, pn, pr, un, tot in orders:
        if (r["partition"], r["offset"]) not in keep:
            continue
        d = days[(r["timestamp"].date(), pid)]
        if d[0] is None or (r["timestamp"], r["offset"]) > d[0][0]:
            d[0] = ((r["timestamp"], r["offset"]), pn)
        d[1] += 1
        d[2] += q or 0
        d[3] += tot or 0
        d[4] += pn is None
    want = [(k[0], k[1], v[0][1], v[1], v[2], v[3], v[4]) for k, v in days.items()]
    assert spark_rows(services.shop_revenue_daily(spark, folder)) == rows_of(want)


def test_shop_order_intake(spark, folder):
    import json
    req = sorted(B.load(folder, "order_requests"), key=lambda r: (r["received_at"], r["request_id"]))
    want, off = {}, 0
    for r in req:
        media = (r["content_type"] or "").split(";")[0].strip().lower()
        if media != "application/json" or not r["body"]:
            want[r["request_id"]] = (True, off, {})
            off += 1
            continue
        ok, v = B.json_value(r["body"])
        if ok and isinstance(v, (dict, list)):
            want[r["request_id"]] = (True, off, v)
            off += 1
        else:
            want[r["request_id"]] = (False, None, None)
    got = {r["request_id"]: (r["accepted"], r["offset"], json.loads(r["value"]) if r["value"] is not None else None)
           for r in services.shop_order_intake(spark, folder).collect()}
    assert got == want



def test_food_order_totals_and_chat_activity(spark, folder, log):
    kept = {}
    for r in log:
        k = (r["topic"], r["partition"], r["key"], r["value"], r["timestamp"])
        if k not in kept or r["offset"] < kept[k]["offset"]:
            kept[k] = r
    tot = defaultdict(lambda: [0, 0, 0])
    day = defaultdict(lambda: [0, 0])
    for r in kept.values():
        o = B.json_object(r["value"])
        if r["topic"] == "orders" and o is not None:
            if B.string_member(o, "order_id") is not None and B.string_member(o, "item") is not None:
                q = B.int_member(o, "quantity")
                t = tot[(B.string_member(o, "user"), o["item"])]
                t[0] += 1
                t[1] += q or 0
                t[2] += q is None or q < 1
        if r["topic"] == "chat-room" and o is not None and isinstance(o.get("user"), str):
            d = day[(r["timestamp"].date(), o["user"])]
            d[0] += 1
            d[1] += o.get("message") in (None, "")
    assert spark_rows(consumers.food_order_totals(spark, folder)) == rows_of([(*k, *v) for k, v in tot.items()])
    per_day = defaultdict(int)
    for (d, _), v in day.items():
        per_day[d] += v[0]
    want = [(d, u, n, e, n / per_day[d]) for (d, u), (n, e) in day.items()]
    assert spark_rows(consumers.chat_user_activity(spark, folder)) == rows_of(want)


def test_post_clock_skew(spark, folder, log):
    want = []
    for r in log:
        o = B.json_object(r["value"]) if r["topic"] == "my_test_topic" else None
        c = B.string_member(o, "created_at")
        if c is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", c):
            continue
        try:
            created = dt.datetime.strptime(c, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            continue
        skew = int((r["timestamp"].replace(microsecond=0) - created).total_seconds())
        if abs(skew) > 60:
            want.append((r["partition"], r["offset"], c, r["timestamp"], skew))
    assert spark_rows(consumers.post_clock_skew(spark, folder)) == rows_of(want)


def test_text_roundtrip_and_dump(spark, folder, log):
    want = [(r["topic"], r["partition"], r["offset"], B.utf8(r["key"]), B.utf8(r["value"]),
             r["key"] is None or B.utf8(r["key"]) is not None, r["value"] is None or B.utf8(r["value"]) is not None)
            for r in log]
    assert spark_rows(log_reports.text_roundtrip(spark, folder)) == rows_of(want)
    dump = [(r["partition"], r["offset"], B.replace_decode(r["value"])) for r in log if r["topic"] == "orders"]
    assert spark_rows(log_reports.topic_dump(spark, folder)) == rows_of(dump)


def test_start_and_seek(spark, folder, log):
    commits = B.load(folder, "group_commits")
    pos = B.latest_position(commits, "order-tracker", "orders")
    parts = {r["partition"] for r in log if r["topic"] == "orders"}
    first = {p: min(r["offset"] for r in log if r["topic"] == "orders" and r["partition"] == p) for p in parts}
    want = [(p, pos[p], "committed") if pos.get(p, -1) >= 0 else (p, first[p], "earliest") for p in parts]
    assert spark_rows(consumers.start_position(spark, folder)) == rows_of(want)
    topics = {c["topic"] for c in commits if c["group_id"] == "order-tracker"}
    allpos = {(t, p): o for t in topics for p, o in B.latest_position(commits, "order-tracker", t).items()}
    seek = [(r["topic"], r["partition"], r["offset"]) for r in log
            if allpos.get((r["topic"], r["partition"]), -1) >= 0 and r["offset"] >= allpos[(r["topic"], r["partition"])]]
    assert spark_rows(consumers.offset_commit_seek(spark, folder)) == rows_of(seek)


def test_commit_positions_merge(spark, folder):
    commits = {tuple(c.values()): c for c in B.load(folder, "group_commits")}.values()
    best, n = {}, defaultdict(int)
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        n[k] += 1
        key = (c["committed_at"], c["next_offset"], c["member_id"] or "")
        if k not in best or key > best[k][0]:
            best[k] = (key, c)
    want = [(*k, None if c["next_offset"] == -1 else c["next_offset"], c["committed_at"], c["member_id"], n[k])
            for k, (_, c) in best.items()]
    assert spark_rows(consumers.commit_positions_merge(spark, folder)) == rows_of(want)


def test_sketches_within_bounds(spark, folder, log):
    by_part = defaultdict(list)
    for r in log:
        by_part[(r["topic"], r["partition"])].append(r)
    for r in log_reports.approx_distinct_keys(spark, folder).collect():
        rows = by_part[(r["topic"], r["partition"])]
        exact = len({x["key"] for x in rows if x["key"] is not None})
        assert r["records"] == len(rows)
        assert (r["keys_estimate"] == exact) if exact <= 100 else abs(r["keys_estimate"] - exact) <= 0.1 * exact
    sizes = defaultdict(list)
    for x in log:
        if x["value"] is not None:
            sizes[x["topic"]].append(len(x["value"]))
    for r in log_reports.value_size_quantiles(spark, folder).collect():
        s = sizes[r["topic"]]
        assert r["values"] == len(s) and r["max_bytes"] == max(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(1 for x in s if x <= v) / len(s) >= q - 0.01
            assert sum(1 for x in s if x < v) / len(s) <= q + 0.01
    counts, totals = defaultdict(int), defaultdict(int)
    for x in log:
        totals[x["topic"]] += 1
        if x["key"] is not None:
            counts[(x["topic"], x["key"])] += 1
    got = {(r["topic"], bytes(r["key"])): r["records_estimate"] for r in log_reports.approx_hot_keys(spark, folder).collect()}
    for (t, k), c in counts.items():
        share = c / totals[t]
        if share >= 0.011:
            assert (t, k) in got
        if share < 0.009:
            assert (t, k) not in got
    for (t, k), est in got.items():
        assert abs(est - counts[(t, k)]) <= 0.001 * totals[t]


def test_ack_latency_within_bounds(spark, folder):
    rows = {tuple(s.values()): s for s in B.load(folder, "send_log")}.values()
    groups = defaultdict(list)
    for s in rows:
        if s["acked_at"] is not None:
            ms = (s["acked_at"] - s["sent_at"]) / dt.timedelta(milliseconds=1)
            groups[(s["client_id"], s["sent_at"].replace(minute=0, second=0, microsecond=0), s["error"] is None)].append(ms)
    got = deliveries.ack_latency_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[(r["client_id"], r["window_start"], r["ok"])]
        assert r["attempts"] == len(g) and math.isclose(r["max_ms"], max(g))
        for q, v in ((0.5, r["p50_ms"]), (0.99, r["p99_ms"])):
            assert sum(1 for x in g if x <= v) / len(g) >= q - 0.01 - 1e-9
            assert sum(1 for x in g if x < v) / len(g) <= q + 0.01 + 1e-9


def test_purchase_counts(spark, folder, log):
    kept = {}
    for r in log:
        if r["topic"] == "purchases":
            k = (r["partition"], r["key"], r["value"], r["timestamp"])
            if k not in kept or r["offset"] < kept[k]["offset"]:
                kept[k] = r
    agg = {}
    for r in kept.values():
        if r["value"] is None:
            continue
        k = (r["key"], r["value"])
        n, lo, hi = agg.get(k, (0, r["timestamp"], r["timestamp"]))
        agg[k] = (n + 1, min(lo, r["timestamp"]), max(hi, r["timestamp"]))
    want = [(B.replace_decode(k), B.replace_decode(v), n, lo, hi) for (k, v), (n, lo, hi) in agg.items()]
    assert spark_rows(log_reports.purchase_counts(spark, folder)) == rows_of(want)
