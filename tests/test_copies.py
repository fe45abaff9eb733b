"""Differences between a log and its copies, against a plain comparison of positions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from topiclake.operators.copies import copy_differences
from topiclake.schemas import ENVELOPE

START = dt.datetime(2026, 3, 1)


def plain(original, copy):
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (original, copy)):
        for key, value, *place, time in rows:
            side[tuple(place)][key, value, time] += 1
    found = {}
    for place in sides[0].keys() | sides[1].keys():
        here, there = sides[0][place], sides[1][place]
        if here != there:
            status = ("repeated" if there.total() > 1 else "missing" if not there else "extra" if not here else "changed")
            unlike = [f for i, f in enumerate(["key", "value", "timestamp"]) if len({r[i] for r in [*here, *there]}) > 1]
            found[place] = (status, unlike if status == "changed" else None)
    return found


def found(spark, original, copy, root, **sizes):
    frames = [spark.createDataFrame(rows, ENVELOPE) for rows in (original, copy)]
    rows = copy_differences(*frames, str(root), **sizes).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): (r.status, r.fields) for r in rows}


@pytest.mark.parametrize("size, fan", [(1, 1), (8, 4), (1024, 1024)])
def test_every_kind_of_damage_is_named(spark, tmp_path, size, fan):
    draw = random.Random(size)
    # Made-up records in two topics, with null and empty keys and values.
    log = [(draw.choice([None, b"", b"k"]), draw.choice([None, b"", b"v", b"w"]), topic, p, o, START + dt.timedelta(seconds=o))
           for topic in ("a", "b") for p in range(2) for o in range(0, 400, p + 1)]
    copy = []
    for r in log:
        kind = draw.randrange(40)
        changed = {1: (b"" if r[0] is None else None, *r[1:]), 2: (r[0], (r[1] or b"") + b"\0", *r[2:]),
                   3: (*r[:5], r[5] + dt.timedelta(microseconds=1)), 4: (b"new", b"new", *r[2:])}.get(kind, r)
        copy += [] if kind == 0 else [changed] * (2 if kind == 5 else 1)
        if kind == 6:
            copy.append((*r[:2], "c", *r[3:]))
    draw.shuffle(copy)
    want = plain(log, copy)
    assert {s for s, _ in want.values()} == {"repeated", "missing", "extra", "changed"}
    assert found(spark, log, copy, tmp_path / "x", size=size, fan=fan) == want
    assert found(spark, log, log[::-1], tmp_path / "y", size=size, fan=fan) == {}


def test_repeats_in_the_original_and_swapped_nulls(spark, tmp_path):
    row = lambda key, value, offset: (key, value, "t", 0, offset, START)
    log = [row(b"k", b"v", 0)] * 2 + [row(b"x", None, 1), row(b"k", b"v", 2), row(b"k", b"w", 2), row(b"k", b"v", 3), row(b"k", b"v", 3)]
    copy = [row(b"k", b"v", 0), row(None, b"x", 1), row(b"k", b"v", 2), row(b"k", b"v", 3), row(b"k", b"v", 3)]
    assert found(spark, log, copy, tmp_path / "x") == plain(log, copy) == {
        ("t", 0, 0): ("changed", []), ("t", 0, 1): ("changed", ["key", "value"]), ("t", 0, 2): ("changed", ["value"])}
    assert found(spark, log, [], tmp_path / "y") == {("t", 0, o): ("missing", None) for o in range(4)}
    assert found(spark, [], [], tmp_path / "z") == {}


def test_one_change_opens_one_range(spark, tmp_path):
    log = [(None, b"v", "t", 0, o, START) for o in range(5000)]
    copy = [(None, b"w" if o == 3000 else b"v", "t", 0, o, START) for o in range(5000)]
    assert found(spark, log, copy, tmp_path, size=10, fan=10) == {("t", 0, 3000): ("changed", ["value"])}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/ranges").collect()] == [("t", 0, 300)]
