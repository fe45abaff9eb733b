"""Product pairs, JSON profiles, consumption delays and log moves against plain versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.brute import json_value, load, utf8
from tests.helpers import duck_rows, rows_of, spark_rows
from topiclake.operators.baskets import BOUGHT_TOGETHER_SQL, bought_together
from topiclake.operators.delays import consume_delay
from topiclake.plans import consumers, log_reports, services
from topiclake.schemas import COMMIT_DDL, ENVELOPE

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_match_sql(spark, block):
    # Made-up baskets: one user holds every product, others a few; ids differ in case and accents.
    rows = [("heavy", f"p{i}") for i in range(40)] + [(f"u{i % 7}", f"p{i * i % 11}") for i in range(60)]
    rows += [("u1", "P1"), ("u1", "é"), ("u1", None), (None, "p1"), ("u2", "é"), ("u1", "p1"), ("u1", "p1")]
    con = duckdb.connect()
    con.execute("CREATE TABLE held (user_id VARCHAR, product_id VARCHAR)")
    con.executemany("INSERT INTO held VALUES (?, ?)", sorted({r for r in rows if None not in r}))
    found = bought_together(spark.createDataFrame(rows, "user_id string, product_id string"), block)
    assert spark_rows(found) == duck_rows(con, BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_pairs_use_each_order_once(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    kept = {(r.topic, r.partition, r.offset) for r in log_reports.retry_dedupe(spark, folder).collect()}
    held = defaultdict(set)
    for r in services.order_enrich(spark, folder).collect():
        if ("orders", r.partition, r.offset) in kept and None not in (r.user_id, r.product_id):
            held[r.user_id].add(r.product_id)
    pairs = Counter((a, b) for products in held.values() for a in products for b in products if a.encode() < b.encode())
    found = services.bought_together(spark, folder).collect()
    assert {(r.product_a, r.product_b): r.users_both for r in found} == pairs


def paths(value, at="$"):
    if isinstance(value, dict):
        yield at, "object"
        for name, inner in value.items():
            yield from paths(inner, f"{at}.{name}")
    elif isinstance(value, list):
        yield at, "array"
        for inner in value:
            yield from paths(inner, f"{at}[]")
    else:
        kind = {str: "string", bool: "boolean", int: "integer", float: "number", type(None): "null"}
        yield at, kind[type(value)]


def plain_profile(rows):
    found, total = Counter(), Counter()
    for topic, value in rows:
        ok, parsed = json_value(utf8(value))
        if ok:
            total[topic] += 1
            found.update((topic, *p) for p in set(paths(parsed)))
    return rows_of((*k, n, n / total[k[0]]) for k, n in found.items())


@pytest.mark.parametrize("scale", SCALES)
def test_profile_matches_a_walk(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = [(r["topic"], r["value"]) for r in load(folder, "topic_log")]
    assert spark_rows(log_reports.topic_schema_profile(spark, folder)) == plain_profile(rows)


def test_delays_with_rewinds_and_whole_blocks(spark):
    start = dt.datetime(2026, 3, 1)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    records = [(None, None, "t", 0, i, at(i)) for i in range(0, 900, 2)]
    commits = [("g", "t", 0, 5, at(1)), ("g", "t", 0, 5, at(1)), ("g", "t", 0, 700, at(50)), ("g", "t", 0, 90, at(60)),
               ("g", "t", 0, 700, at(70)), ("g", "t", 0, 810, at(2000)), ("g", "t", 0, -1, at(0)), ("h", "t", 0, 900, at(9)), ("h", "u", 0, 9, at(9))]
    frame = spark.createDataFrame([(*c, None) for c in commits], COMMIT_DDL)
    found = consume_delay(spark.createDataFrame(records, ENVELOPE), frame, block=16).collect()
    want = defaultdict(list)
    for _, _, _, _, offset, time in records:
        if 5 <= offset < 810:
            want[time.replace(minute=0)].append((at(50 if offset < 700 else 2000) - time).total_seconds())
    assert {r.window_start: (r.consumed, round(r.mean_delay_s, 6), r.max_delay_s) for r in found} == {
        k: (len(v), round(sum(v) / len(v), 6), max(v)) for k, v in want.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_moved_groups_read_the_same_records(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    moved = consumers.log_migrate(spark, folder, str(tmp_path)).collect()
    kept = defaultdict(list)
    for r in log_reports.retry_dedupe(spark, folder).collect():
        kept[r.topic, r.partition].append(r.offset)
    latest = {}
    for c in load(folder, "group_commits"):
        place = (c["group_id"], c["topic"], c["partition"])
        latest[place] = max(latest.get(place, (dt.datetime.min, -2)), (c["committed_at"], c["next_offset"]))
    assert {(r.group_id, r.topic, r.partition): (r.old_position, r.new_position) for r in moved} == {
        k: (old, sum(o < old for o in kept[k[1:]]) if old >= 0 else old) for k, (_, old) in latest.items()}
    stored = spark.read.parquet(f"{tmp_path}/records").select("topic", "partition", "offset", "old_offset").collect()
    new = defaultdict(dict)
    for r in stored:
        new[r.topic, r.partition][r.offset] = r.old_offset
    assert {k: [v[i] for i in range(len(v))] for k, v in new.items()} == {k: sorted(v) for k, v in kept.items()}
