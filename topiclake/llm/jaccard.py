"""Join near-duplicate texts by the exact Jaccard similarity of their word shingles.

Texts are first gathered into groups of similar ones. A matrix then holds, for every shingle,
the groups whose members use it: the union of each group's shingles. How many shingles a text
shares with a group's union bounds its similarity to every member, so only the groups that
reach the bound are opened and compared member by member.

Only each text's rarest shingles enter the matrix, so that a line or passage which very many
texts share does not bring them all together. If at most d shingles of a text can be missing from
a partner, the first d + j of both, in any order that is the same for all texts, have at least j in
common. For the same reason a text needs a look only if enough of its smallest hashes occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.components import components
from topiclake.llm.tables import written
from topiclake.llm.textbatch import gram_hashes, lists, mix, signed, slices, split_words, starts_inside, word_hashes

GROUP_SHINGLES, GROUP_TEXTS = 262_144, 2048  # about the most in one group: larger ones are split
ROUNDS = 6
SPARE = 10  # a tenth of its shingles more than a text must send: one chance hit then rarely decides


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and how many each text has."""
    words = split_words(texts)
    hashes, counts = word_hashes(words, lower=True), words.counts
    at = starts_inside(words, n)
    found, doc = [gram_hashes(hashes, n)[at]], [words.doc[at]]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        if len(short):
            found.append(gram_hashes(hashes, k, seed=k)[words.first[short]])
            doc.append(short)
    value, doc = np.concatenate(found), np.concatenate(doc)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], np.bincount(doc[new], minlength=len(texts))


def _missing(n, percent: int):
    """The most shingles of a text with ``n`` that a partner can lack."""
    return n - (n * percent + 99) // 100


def _sketch(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            value, count = shingles(part.column("text"), n)
            ends = np.concatenate([[0], np.cumsum(count)])
            zero = np.zeros(1, np.uint64)
            total = [np.concatenate([zero, np.cumsum(x)]) for x in (value, mix(value))]
            prints = [signed(t[ends[1:]] - t[ends[:-1]]) for t in total]
            take = np.minimum(count, _missing(count, percent) + 1 + count // SPARE)
            place = np.arange(len(value)) - np.repeat(ends[:-1], count)
            low = value[place < np.repeat(take, count)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(count), *map(pa.array, prints), lists(signed(low), take)],
                ["id", "n", "f", "g", "low"])
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            value, count = shingles(part.column("text"), n)
            starts = np.cumsum(count) - count
            low = [np.minimum.reduceat(mix(value + np.uint64(r)), starts) for r in range(2 * ROUNDS)]
            keys = np.column_stack([signed(mix(low[2 * r]) + low[2 * r + 1]) for r in range(ROUNDS)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(count),
                 *(lists(x.ravel(), np.full(len(count), ROUNDS)) for x in (signed(np.column_stack(low[::2])), keys)),
                 lists(signed(value), count)], ["id", "n", "kin", "keys", "value"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sides = []
                for name in ("v", "w"):
                    size = np.diff(part.column(name).offsets.to_numpy())
                    row = np.repeat(np.arange(part.num_rows), size)
                    sides.append((row, part.column(name).flatten().to_numpy(), size))
                row, value = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
                order = np.lexsort((value, row))
                same = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
                both = np.bincount(row[order][1:][same], minlength=part.num_rows)
                yield part.filter(pa.array(100 * both >= percent * (sides[0][2] + sides[1][2] - both))).select(["a", "b"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("value").alias("v"))
    two = sets.select(F.col("id").alias("b"), F.col("value").alias("w"))
    return written(pairs.join(one, "a").join(two, "b").mapInArrow(_similar(percent), "a bigint, b bigint"), "shingle_links")


def _least_common(n: Column, percent: int) -> Column:
    """The fewest of its first shingles that a text of ``n`` shingles shares with any partner."""
    return F.floor(F.ceil(n * percent / 100) / SPARE) + 1


def _left_out(n: Column, percent: int) -> Column:
    """How many of its ``n`` shingles, the most common ones, a text keeps out of the matrix."""
    return F.ceil(n * percent / 100) - F.floor(n / SPARE) - 1


def _grouped(sets: DataFrame) -> DataFrame:
    """(id, group): similar texts, in groups of bounded size.

    Of several smallest hashes each text follows the one that most texts have, so that a large
    family ends up in few groups, also where its members differ too much to be linked.
    """
    kin = sets.select("id", "n", F.explode("kin").alias("key"))
    held = kin.groupBy("key").agg(F.count("*").alias("c"))
    keyed = kin.join(held, "key").groupBy("id", "n").agg(F.max(F.struct("c", "key"))["key"].alias("key"))
    parts = keyed.groupBy("key").agg(_parts(F.col("n")).alias("parts"))
    return keyed.join(parts, "key").select("id", F.xxhash64("key", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("group"))


def _open_groups(sets: DataFrame, grouped: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """(id, group): the groups that each text must be compared with, as they may hold similar
    texts which are not connected to it yet. Of two connected lots the smaller one asks, so that
    a few texts beside a large family look it up, and not the whole family them."""
    lots = joined.join(joined.groupBy("component").agg(F.count("*").alias("size")), "component")
    tokens = (sets.join(joined, "id", "left")
              .select("id", "n", F.coalesce("component", "id").alias("of"), F.explode("value").alias("token")))
    # Shingles that only one lot uses are the rarest: they take their places, but find nothing.
    spread = (tokens.groupBy("token").agg(F.count("*").alias("c"), F.min("of").alias("low"), F.max("of").alias("high"))
              .where("low < high").select("token", "c"))
    commonest_first = Window.partitionBy("id").orderBy(F.desc("c"), F.desc("token"))
    rare = (tokens.join(spread, "token").withColumn("place", F.row_number().over(commonest_first))
            .where(F.col("place") > _left_out(F.col("n"), percent)).select("id", "n", "token"))
    used = written(rare.join(grouped, "id").join(lots, "id", "left").select(
        "token", "id", "n", "group", F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "id").alias("of")).alias("g")),
        "matrix")
    matrix = used.groupBy("token", F.col("group").alias("other")).agg(F.max("g").alias("top"))
    return (used.join(matrix, "token").where("top > g").groupBy("id", "n", "other").agg(F.count("*").alias("hits"))
            .where(F.col("hits") >= _least_common(F.col("n"), percent)).select("id", F.col("other").alias("group")))


def _compare(percent: int):
    """Link the similar texts of two lots; of each connected lot only as many links as it needs."""
    def side(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids = row.field("id").to_numpy()
        size = np.diff(row.field("value").offsets.to_numpy())
        return ids, size, np.repeat(np.arange(len(ids)), size), row.field("value").flatten().to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (one, n, r, v), (two, m, s, w) = (side(batch.column(c)[i].values) for c in ("v", "w"))
                shared = np.intersect1d(v, w)
                both = np.zeros((len(one), len(two)), np.float32)
                for at in range(0, len(shared), 8192):
                    part = shared[at:at + 8192]
                    left, right = (_incidence(part, row, value, rows) for row, value, rows in ((r, v, len(one)), (s, w, len(two))))
                    both += left @ right.T
                near = 100 * both >= percent * (n[:, None] + m[None, :] - both)
                near &= one[:, None] != two[None, :]
                a, b = _spanning(near, one, two)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _incidence(tokens: np.ndarray, row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(tokens, value), len(tokens) - 1)
    hit = tokens[at] == value
    out = np.zeros((rows, len(tokens)), np.float32)
    out[row[hit], at[hit]] = 1
    return out


def _spanning(near: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``near`` connects, at most one for each text."""
    open_, a, b = near.any(1), [], []
    while open_.any():
        rows = np.zeros(len(one), bool)
        rows[np.argmax(open_)] = True
        columns = np.zeros(len(two), bool)
        while True:
            new = near[rows].any(0) & ~columns
            if not new.any():
                break
            columns |= new
            rows |= near[:, new].any(1)
        open_ &= ~rows
        ids = np.concatenate([one[rows], two[columns]])
        a.append(ids[ids != ids.min()])
        b.append(np.full(len(a[-1]), ids.min()))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))


def _parts(n: Column) -> Column:
    """Into how many parts texts with ``n`` shingles each are split."""
    return F.ceil(F.greatest(F.sum(n) / GROUP_SHINGLES, F.count("*") / GROUP_TEXTS))


def _group_links(opened: DataFrame, sets: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Compare every opened group with the texts that ask for it, many texts at a time."""
    opened = written(opened, "opened_groups")
    text = F.struct("id", "value")
    members = sets.join(grouped, "id").groupBy("group").agg(F.collect_list(text).alias("w"))
    parts = opened.join(sets.select("id", "n"), "id").groupBy("group").agg(_parts(F.col("n")).alias("parts"))
    asking = (opened.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id", "group"), F.col("parts")))
              .join(sets.select("id", "value"), "id").groupBy("group", "part").agg(F.collect_list(text).alias("v")))
    asked = parts.select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(members, "group")
    return written(asking.join(asked, ["group", "part"]).select("v", "w")
                   .mapInArrow(_compare(percent), "a bigint, b bigint"), "group_links")


def join_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                 percent: int = 85) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are cut at ASCII white space, with A-Z in lower case. A text's set holds its distinct
    runs of ``shingle`` words; a text with fewer words has its whole sequence as the only one.
    Null and empty texts have an empty set and link with nothing. Equal sets are merged before
    anything is compared, and texts that links already connect are not compared again. Keys
    must be whole numbers, unique and not null. Returns (key, n_shingles, component_id), one row
    per document; component_id is the smallest key that links reach.
    """
    docs = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketch = written(docs.mapInArrow(_sketch(shingle, percent), "id bigint, n bigint, f bigint, g bigint, low array<bigint>"), "sketches")
    prints = ["n", "f", "g"]
    first = sketch.where("n > 0").groupBy(*prints).agg(F.min("id").alias("rep"))
    tokens = sketch.select("id", F.explode("low").alias("token"))
    again = tokens.groupBy("token").agg(F.count("*").alias("c")).where("c > 1").select("token")
    low = written(tokens.join(again, "token").select("token", "id"), "shared_shingles")
    sizes = sketch.select("id", *prints).join(first, prints).where("id = rep").select("id", "n")
    suspects = (low.groupBy("id").agg(F.count("*").alias("c")).join(sizes, "id")
                .where(F.col("c") >= _least_common(F.col("n"), percent)).select("id"))
    sets = written(docs.join(suspects, "id").mapInArrow(
        _sets(shingle), "id bigint, n bigint, kin array<bigint>, keys array<bigint>, value array<bigint>"), "shingle_sets")

    alike = sets.select("id", F.posexplode("keys").alias("round", "key"))
    leaders = alike.groupBy("round", "key").agg(F.min("id").alias("b"), F.count("*").alias("c")).where("c > 1")
    near = alike.join(leaders, ["round", "key"]).where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links = _links(near, sets, percent)
    # Members too far from the first leader of a large group may be near another one.
    group = written(components(links), "connected_texts")
    placed = alike.join(group, "id", "left").withColumn("g", F.coalesce("component", "id"))
    others = (placed.groupBy("round", "key").agg(F.min("g").alias("low"), F.max("g").alias("high"),
                                                 F.min(F.struct(F.xxhash64("id", "round"), "id", "g")).alias("x"))
              .where("low < high").select("round", "key", F.col("x.id").alias("b"), F.col("x.g").alias("h")))
    near = placed.join(others, ["round", "key"]).where("g <> h").select(F.col("id").alias("a"), "b").distinct()
    links = links.unionByName(_links(near, sets, percent))
    grouped = written(_grouped(sets), "token_groups")
    opened = _open_groups(sets, grouped, components(links), percent)
    more = _group_links(opened, sets, grouped, percent)
    joined = components(links.unionByName(more))
    merged = first.join(joined, first["rep"] == joined["id"], "left").select(*prints, F.coalesce("component", "rep").alias("c"))
    kind = documents.schema[key].dataType.simpleString()
    return (sketch.select("id", *prints).join(merged, prints, "left")
            .select(F.col("id").cast(kind).alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("c", "id").cast(kind).alias("component_id")))
