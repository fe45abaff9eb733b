"""A topic with more partitions and its groups' new positions, against plain Python."""

import datetime as dt
import os
import zlib
from collections import defaultdict

import pytest

from tests.brute import load
from topiclake.plans import consumers


@pytest.mark.parametrize("scale, topic, n", [("odd", "purchases", 12), ("sf0.01", "purchases", 12), ("odd", "chat-room", 2), ("odd", "orders", 2)])
def test_records_keep_their_order_and_groups_skip_none(spark, data_root, scale, topic, n, tmp_path):
    folder = os.path.join(data_root, scale)
    new, rank = defaultdict(list), {}
    for r in sorted((r for r in load(folder, "topic_log") if r["topic"] == topic), key=lambda r: (r["partition"], r["offset"])):
        p = r["partition"]
        rank[p] = max(rank.get(p, r["timestamp"]), r["timestamp"])
        new[p % n if r["key"] is None else zlib.crc32(r["key"]) % n].append((rank[p], p, r["offset"]))
    want = {(old, at): (p, i) for p, rows in new.items() for i, (_, old, at) in enumerate(sorted(rows))}
    moved = consumers.topic_repartition(spark, folder, topic, n, str(tmp_path)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in moved} == want and len(moved) == len(want) > 0

    latest = defaultdict(dict)
    for c in load(folder, "group_commits"):
        if c["topic"] == topic:
            held = latest[c["group_id"]]
            held[c["partition"]] = max(held.get(c["partition"], (dt.datetime.min, -1)), (c["committed_at"], c["next_offset"]))
    positions, again = {}, {}
    for group, held in latest.items():
        again[group] = 0
        for p, rows in new.items():
            unread = [at >= held.get(old, (None, -1))[1] for _, old, at in sorted(rows)]
            positions[group, p] = unread.index(True) if True in unread else len(unread)
            again[group] += unread[positions[group, p]:].count(False)
    commits = spark.read.parquet(f"{tmp_path}/commits").collect()
    assert {(r.group_id, r.partition): r.next_offset for r in commits} == positions and len(commits) == len(positions)
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/reread").collect()} == set(again.items())
