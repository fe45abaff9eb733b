"""Operators checked against brute-force versions on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from topiclake.operators import groups as G
from topiclake.operators import sends
from topiclake.operators.ordered import count_below, number_rows, previous_row, running_max_before
from topiclake.operators.profile import partition_keyless, retry_copies
from topiclake.operators.publish import publish
from topiclake.schemas import ENVELOPE
from topiclake.session import job_dir
from topiclake.sources.store import TopicStore

T0 = dt.datetime(2026, 3, 1)


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(3), i * 7 + rnd.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, o bigint").dropDuplicates()
    got = {(r["g"], r["o"]): r["seq"] for r in number_rows(df, ["o"], ["g"], chunk=F.floor(F.col("o") / 50)).collect()}
    for g in range(3):
        orders = sorted(o for gg, o in set(rows) if gg == g)
        assert [got[(g, o)] for o in orders] == list(range(len(orders)))


def test_number_rows_default_chunks_with_start(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "o")
    got = sorted((r["o"], r["seq"]) for r in number_rows(df, ["o"], start=F.lit(10)).collect())
    assert [s for _, s in got] == list(range(10, 10 + len(got)))


def test_previous_row_and_running_max_cross_chunks(spark):
    rnd = random.Random(3)
    rows = [(g, o, rnd.randrange(100)) for g in range(2) for o in rnd.sample(range(400), 120)]
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    chunk = F.floor(F.col("o") / 37)
    prev = {(r["g"], r["o"]): r["prev_v"] for r in previous_row(df, ["g"], ["o"], chunk, ["v"]).collect()}
    rmax = {(r["g"], r["o"]): r["m"] for r in running_max_before(df, ["g"], ["o"], chunk, "v", "m").collect()}
    for g in range(2):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, _) in enumerate(seq):
            assert prev[(g, o)] == (seq[i - 1][1] if i else None)
            assert rmax[(g, o)] == (max(v for _, v in seq[:i]) if i else None)


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(5)
    recs = [(g, rnd.randrange(1000)) for g in range(2) for _ in range(300)]
    pts = [(g, rnd.randrange(-5, 1100)) for g in range(2) for _ in range(40)]
    rdf = spark.createDataFrame(recs, "g int, v bigint")
    pdf = spark.createDataFrame(pts, "g int, p bigint")
    got = sorted((r["g"], r["p"], r["n"]) for r in count_below(rdf, pdf, ["g"], "v", "p", 64, "n").collect())
    want = sorted((g, p, sum(1 for gg, v in recs if gg == g and v < p)) for g, p in pts)
    assert got == want


def _log(spark, rows):
    return spark.createDataFrame(
        [(None if k is None else bytearray(k), None if v is None else bytearray(v), t, p, o, T0 + dt.timedelta(seconds=s))
         for k, v, t, p, o, s in rows], ENVELOPE)


def test_retry_copies_law(spark):
    log = _log(spark, [(b"k", b"v", "t", 0, 0, 1), (b"k", b"v", "t", 0, 1, 1), (b"k", b"v", "t", 0, 2, 2),
                       (None, None, "t", 0, 3, 5), (None, None, "t", 0, 4, 5), (b"K", b"v", "t", 0, 5, 1)])
    got = sorted((r["offset"], r["copies"]) for r in retry_copies(log).collect())
    assert got == [(0, 2), (2, 1), (3, 2), (5, 1)]
    assert sum(c for _, c in got) == log.count()


def test_partition_keyless_round_robin(spark):
    log = _log(spark, [(None, b"x", "a", p, o, o) for p in range(3) for o in range(5)] + [(b"", b"x", "a", 0, 99, 1)])
    got = partition_keyless(log, 3).collect()
    assert sorted(r["seq"] for r in got) == list(range(15))
    sizes = [sum(1 for r in got if r["assigned"] == i) for i in range(3)]
    assert max(sizes) - min(sizes) <= 1


def test_publish_appends_continue_offsets(spark):
    store = TopicStore(spark, job_dir(spark, "publish_test"))
    rows = spark.createDataFrame([(i, f"k{i % 4}", f"v{i}") for i in range(40)], "id bigint, k string, v string")
    publish(store, rows.where("id < 25"), "t", 3, ["id"], key=F.col("k"), value=F.col("v"))
    publish(store, rows.where("id >= 25"), "t", 3, ["id"], key=F.col("k"), value=F.col("v"))
    back = store.read("t").collect()
    for p in range(3):
        offs = sorted(r["offset"] for r in back if r["partition"] == p)
        assert offs == list(range(len(offs)))
    by_key = {}
    for r in back:
        by_key.setdefault(bytes(r["key"]), set()).add(r["partition"])
    assert all(len(s) == 1 for s in by_key.values())
    assert len(back) == 40


def _commits(spark, rows):
    return spark.createDataFrame([(g, t, p, o, T0 + dt.timedelta(seconds=s), m) for g, t, p, o, s, m in rows],
                                 "group_id string, topic string, partition int, next_offset bigint, "
                                 "committed_at timestamp, member_id string")


def test_start_positions_policies(spark):
    log = _log(spark, [(None, b"x", "t", p, o, o) for p in range(3) for o in range(2, 6)])
    commits = _commits(spark, [("g", "t", 0, 4, 10, None), ("g", "t", 0, 3, 10, None), ("g", "t", 1, -1, 11, None)])
    got = {r["partition"]: (r["start_offset"], r["source"]) for r in G.start_positions(log, commits, "g", "t").collect()}
    assert got == {0: (4, "committed"), 1: (2, "earliest"), 2: (2, "earliest")}
    late = {r["partition"]: (r["start_offset"], r["source"]) for r in
            G.start_positions(log, commits, "g", "t", "latest").collect()}
    assert late[1] == (6, "latest")
    with pytest.raises(Exception, match="no committed position"):
        G.start_positions(log, commits, "g", "t", "none").collect()


def test_group_rerun_reads_nothing_new(spark, tmp_path):
    from topiclake.plans.consumers import GroupRun, consume_objects
    from topiclake.schemas import FOOD_ORDER
    log = _log(spark, [(None, b'{"order_id":"a","quantity":1}', "orders", 0, o, o) for o in range(5)]
               + [(None, b"{bad", "orders", 0, 5, 5)])
    commits = _commits(spark, [("order-tracker", "orders", 0, 2, 1, None)])
    root = job_dir(spark, "rerun_test")
    first = consume_objects(GroupRun(spark, log, commits, "order-tracker", "orders", root), FOOD_ORDER, f"{root}/r1")
    assert sorted(r["offset"] for r in first.collect()) == [2, 3, 4]
    second = consume_objects(GroupRun(spark, log, commits, "order-tracker", "orders", root), FOOD_ORDER, f"{root}/r2")
    assert second.count() == 0


def test_send_chains_with_dangling_links_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 9)] + \
           [(21, 23), (23, 22), (22, 25), (25, 21), (26, 23), (27, 26)] + \
           [(100 + i, 100 + i - 1 if i else None) for i in range(13)]
    df = spark.createDataFrame([(a, r, "c", 1, "t", None, None, T0, None, None, None, None) for a, r in rows],
                               "attempt_id bigint, retry_of bigint, client_id string, attempt int, topic string, "
                               "key binary, value binary, sent_at timestamp, acked_at timestamp, error string, "
                               "partition int, offset bigint")
    got = {r["attempt_id"]: (r["root_attempt_id"], r["depth"], r["chain_size"]) for r in sends.chains(df).collect()}
    assert got[4] == (1, 3, 4) and got[6] == (5, 1, 2) and got[9] == (9, 0, 1)
    assert got[112] == (100, 12, 13)
    assert got[7][0] == got[8][0] == 7
    assert [got[a] for a in (21, 25, 22, 23, 26, 27)] == [(21, depth, 6) for depth in range(6)]


def test_only_retries_look_for_their_parents(spark):
    """Attempts without a link would all meet in one task of a join."""
    rows = [(i, None) for i in range(50)] + [(50, 3), (50, 3), (51, 50), (52, 99), (53, 53)]
    log = spark.createDataFrame(rows, "attempt_id bigint, retry_of bigint")
    assert sorted(map(tuple, sends._parents(log).collect())) == [(50, 3), (51, 50)]
    got = {r["attempt_id"]: tuple(r)[1:] for r in sends.chains(log).collect()}
    want = {i: (i, 0, 1) for i in range(54)} | {3: (3, 0, 3), 50: (3, 1, 3), 51: (3, 2, 3)}
    assert got == want


def test_lag_from_offset_index_matches_brute_force(spark):
    rnd = random.Random(11)
    offsets = sorted(rnd.sample(range(3, 20000), 900)) + [30000, 30001]
    log = _log(spark, [(None, b"x", "t", 0, o, 0) for o in offsets])
    positions = [-1, 0, 2, 3, 4, 500, 4096, 4097, 12345, 20000, 25000, 30001, 30002, 99999]
    pos = spark.createDataFrame([("g", "t", 0, p) for p in positions] + [("g", "u", 0, 5)],
                                "group_id string, topic string, partition int, position bigint")
    index = G.offset_index(log)
    got = {(r["topic"], r["position"]): r["lag"] for r in G.lag_from_index(pos, index).collect()}
    for p in positions:
        assert got[("t", p)] == (len(offsets) if p < 0 else sum(1 for o in offsets if o >= p))
    assert got[("u", 5)] == 0
