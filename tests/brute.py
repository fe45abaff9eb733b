"""Plain-Python versions of the jobs, written straight from their definitions.

They load whole tables into memory, so they only suit the small test tables.
"""

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def load(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return rows


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def json_value(text):
    """(True, value) when text is exactly one strict JSON value, else (False, None)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Reject, RecursionError):
        return False, None


def utf8(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def json_object(b):
    t = utf8(b)
    ok, v = json_value(t) if t is not None else (False, None)
    return v if ok and isinstance(v, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def string_member(o, k):
    v = o.get(k) if o is not None else None
    return v if isinstance(v, str) else None


def int_member(o, k):
    v = o.get(k) if o is not None else None
    return v if is_int(v) else None


def error_class(b, schema):
    if b is None:
        return "null_value"
    if utf8(b) is None:
        return "invalid_utf8"
    o = json_object(b)
    if o is None:
        return "malformed_json"
    for k, t in schema.items():
        if k in o and o[k] is not None:
            if t == "string" and not isinstance(o[k], str):
                return "schema_mismatch"
            if t == "integer" and not is_int(o[k]):
                return "schema_mismatch"
    return None


def latest_position(commits, group, topic):
    best = {}
    for c in commits:
        if c["group_id"] == group and c["topic"] == topic:
            k = c["partition"]
            key = (c["committed_at"], c["next_offset"])
            if k not in best or key > best[k][0]:
                best[k] = (key, c["next_offset"])
    return {p: v for p, (_, v) in best.items()}


def group_read(log, commits, group, topic):
    pos = latest_position(commits, group, topic)
    recs = [r for r in log if r["topic"] == topic]
    first = {}
    for r in recs:
        first[r["partition"]] = min(first.get(r["partition"], r["offset"]), r["offset"])
    out = []
    for r in recs:
        p = pos.get(r["partition"])
        start = p if p is not None and p >= 0 else first[r["partition"]]
        if r["offset"] >= start:
            out.append(r)
    return out


def replace_decode(b):
    return None if b is None else b.decode("utf-8", errors="replace")


def chains(sends):
    att = {}
    for s in sends:
        att.setdefault(s["attempt_id"], s)
    out = {}
    for a in att:
        seen, cur, depth = {a}, a, 0
        while True:
            p = att[cur]["retry_of"]
            if p is None or p not in att or p in seen:
                break
            seen.add(p)
            cur, depth = p, depth + 1
        out[a] = (cur, depth)
    size = defaultdict(int)
    for a, (root, _) in out.items():
        size[root] += 1
    return {a: (root, d, size[root]) for a, (root, d) in out.items()}, att


def md5_draw(text, n):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n
