"""The trie of conversations' beginnings, with totals for every subtree.

A node stands for a sequence of first turns; conversations that begin with it are its members.
Totals over subtrees come from contracting the tree in rounds of joins: leaves are raked into
their parents, and chains of nodes with one child are compressed by splicing out nodes that do
not touch. Long conversations thus need a number of rounds that grows with the logarithm of
their length. The spliced nodes then get their totals from the child they were spliced above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.tables import written

CHUNK = 4096
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv, position, role, text) of all turns, positions counting from 1 in each conversation.

    Turns are ordered by ``turn``, null first; equal ones by role, the first 64 characters of the
    text and a hash of it. Null roles and texts become empty. Repeated rows are turns of their
    own. Rows without a ``key`` belong to no conversation and are left out. Other columns are
    ignored. A long conversation is dealt to many tasks, each of which numbers its stretch.
    """
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("_text"), F.col("_hash"), F.col("_row")]
    rows = (conversations.where(F.col(key).isNotNull())
            .select(F.col(key).cast("bigint").alias("conv"), F.col(turn).alias("turn"),
                    F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
            .withColumns({"_text": F.substring("text", 1, 64), "_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id()}))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column("conv").to_numpy()
            begins = np.concatenate([[0], np.flatnonzero(np.diff(conv)) + 1])
            size = np.diff([*begins, len(conv)])
            place = np.arange(len(conv)) - np.repeat(begins, size) + 1
            if conv[0] == last:
                place[:size[0]] += seen
            last, seen = conv[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array(np.full(len(conv), task, np.int32)), pa.array(place.astype(np.int64)),
                 batch.column("role"), batch.column("text")], ["conv", "task", "place", "role", "text"])

    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn", "_text", "_hash", "_row")
                     .mapInArrow(number, "conv bigint, task int, place bigint, role string, text string"), "numbered_turns")
    # Only the first conversation of a task can have begun in an earlier one: at most one row a task.
    before = Window.partitionBy("conv").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begun = (placed.groupBy("conv", "task").agg(F.max("place").alias("n"))
             .select("conv", "task", F.sum("n").over(before).alias("base")).where("base is not null"))
    return (placed.join(F.broadcast(begun), ["conv", "task"], "left")
            .select("conv", (F.col("place") + F.coalesce("base", F.lit(0))).alias("position"), "role", "text"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """For every turn, 128 bits that name the turns up to it (a, b) and those before it (p, q)."""
    of = ["position", "role", "text"]
    steps = turns.select("conv", "position", F.xxhash64(F.lit(1), *of).alias("x"), F.xxhash64(F.lit(2), *of).alias("y"),
                         F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
                         F.floor(F.col("position") / CHUNK).alias("chunk"))
    inside = Window.partitionBy("conv", "chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy("conv", "chunk").agg(F.bit_xor("x").alias("u"), F.bit_xor("y").alias("v"))
               .select("conv", "chunk", F.bit_xor("u").over(earlier).alias("u"), F.bit_xor("v").over(earlier).alias("v")))
    a, b = (F.bit_xor(c).over(inside) for c in "xy")
    return (steps.withColumns({"a": a, "b": b}).join(carried, ["conv", "chunk"])
            .withColumns({c: F.col(c).bitwiseXOR(F.coalesce(d, F.lit(0))) for c, d in (("a", "u"), ("b", "v"))})
            .select("conv", "position", "words", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("p"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("q")))


def _member_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined, ascending members (conv) of every node (depth, a, b).

    Stretches of members are joined to text in many tasks; one task per node then reads a few
    long strings, since this digest has to take them in order.
    """
    node = ["depth", "a", "b"]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(c).to_numpy() for c in (*node, "conv")]
                cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns[:3]], axis=0)) + 1
                begins = np.concatenate([[0], cuts]).astype(np.int64)
                ids = list(map(str, columns[3].tolist()))
                texts = [",".join(ids[a:b]) for a, b in zip(begins, [*begins[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays([*[pa.array(c[begins]) for c in columns], pa.array(texts, pa.string())],
                                                 [*node, "conv", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kept = None, None, pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                at = tuple(row[c] for c in node)
                if at == now:
                    digest.update(b"," + row["ids"].encode())
                else:
                    done += [(*now, digest.hexdigest())] if now else []
                    now, digest = at, hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([dict(zip(kept.names, d)) for d in done], kept)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(kept.names, (*now, digest.hexdigest())))], kept)

    return (ends.repartitionByRange(*node, "conv").sortWithinPartitions(*node, "conv")
            .mapInArrow(stretches, "depth bigint, a bigint, b bigint, conv bigint, ids string")
            .repartition(*node).sortWithinPartitions(*node, "conv")
            .mapInArrow(digests, "depth bigint, a bigint, b bigint, ends string"))


def _lowest_bit(depth: Column) -> Column:
    return depth.bitwiseAND(-depth)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node of a tree (id, parent, depth, up, kids, values).

    ``up`` is the parent's depth and ``kids`` the number of children; only the root has no parent.
    Returns (id, values). Each round removes all leaves and, from chains, the nodes whose depth is
    divisible by fewer powers of two than that of both neighbours: every other one of a chain.
    """
    added = [f"add_{v}" for v in values]
    now = tree.select("*", *[F.lit(0).cast("bigint").alias(a) for a in added])
    leaf = F.col("kids") == 0
    raked, spliced = [], []
    while True:
        raked.append(now.where(leaf).select("id", *values))
        # What a leaf brings to its parent, and the only child that is left where there is one.
        stay = F.col("kids") > 0
        below = now.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count(F.when(stay, 1)).alias("left"), F.min(F.when(stay, F.col("id"))).alias("child"),
            F.min(F.when(stay, F.col("depth"))).alias("down"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(a)).otherwise(0)).alias(f"new_{v}") for v, a in zip(values, added)],
            *[F.sum(F.when(stay, F.col(a)).otherwise(0)).alias(f"over_{v}") for v, a in zip(values, added)])
        low = _lowest_bit(F.col("depth"))
        lone = (F.col("parent").isNotNull() & (F.col("left") == 1) & (low < _lowest_bit(F.col("down")))
                & ((F.col("up") == 0) | (low < _lowest_bit(F.col("up")))))
        rest = written(now.where(stay).drop("kids").join(below, "id")
                       .withColumns({v: F.col(v) + F.col(f"new_{v}") for v in values})
                       .withColumn("lone", lone), "contracted_tree")
        if rest.isEmpty():
            break
        out = rest.where("lone").select("id", "child", F.col("parent").alias("to"), F.col("up").alias("high"),
                                        *[(F.col(v) + F.col(f"over_{v}")).alias(f"gain_{v}") for v in values],
                                        *[(F.col(v) + F.col(a)).alias(f"pass_{v}") for v, a in zip(values, added)])
        spliced.append(out.select("id", "child", *[f"gain_{v}" for v in values]))
        moved = out.drop("id", *[f"gain_{v}" for v in values]).withColumnRenamed("child", "id")
        now = (rest.where("not lone").join(moved, "id", "left")
               .select("id", F.coalesce("to", "parent").alias("parent"), "depth", F.coalesce("high", "up").alias("up"),
                       F.col("left").alias("kids"), *values,
                       *[(F.col(a) + F.coalesce(f"pass_{v}", F.lit(0))).alias(a) for v, a in zip(values, added)]))
    known = raked.pop()
    while spliced:
        known = known.unionByName(raked.pop())
        chain = spliced.pop()
        totals = known.withColumnRenamed("id", "child")
        known = written(known.unionByName(chain.join(totals, "child").select(
            "id", *[(F.col(v) + F.col(f"gain_{v}")).alias(v) for v in values])), "subtree_totals")
    return known


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the root (no turns) on.

    Turns are ordered as in ``number_turns``. ``members`` (key) may name conversations without any
    turn; they belong to the root alone. Returns, per node: the smallest member (key), depth, the
    parent's smallest member, n_convs (members), n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (for each node of the subtree, the words of its last turn times the
    members but one) and ends_sha256 (digest of the ascending members that end here,
    comma-joined). Without any conversation there is no node, not even the root.
    """
    steps = written(_beginnings(number_turns(conversations, key, turn, role, text)), "conversation_steps")
    everyone = steps.select("conv")
    if members is not None:
        everyone = everyone.unionByName(members.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv")))
    last = (everyone.select("conv", F.lit(0).cast("bigint").alias("position"), F.lit(0).cast("bigint").alias("a"),
                            F.lit(0).cast("bigint").alias("b"))
            .unionByName(steps.select("conv", "position", "a", "b"))
            .groupBy("conv").agg(F.max(F.struct("position", "a", "b")).alias("end")))
    last = written(last.select("conv", F.col("end.position").alias("depth"), "end.a", "end.b"), "conversation_ends")
    zero = F.lit(0).cast("bigint")
    root = (last.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv", "n_convs", zero.alias("words"),
                    F.lit(None).cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("q")))
    nodes = written(
        steps.groupBy(F.col("position").alias("depth"), "a", "b")
        .agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
             F.max("p").alias("p"), F.max("q").alias("q")).unionByName(root), "conversation_nodes")
    kids = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p").alias("a"), F.col("q").alias("b"))
            .agg(F.count("*").alias("kids")))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("p"), F.col("b").alias("q"), F.col("conv").alias("parent"))
    nodes = written(
        nodes.join(kids, ["depth", "a", "b"], "left").join(_member_digests(last), ["depth", "a", "b"], "left")
        .join(above, ["depth", "p", "q"], "left")
        .select("conv", "depth", "parent", "n_convs", F.coalesce("kids", zero).alias("kids"), "words",
                F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends")), "conversation_tree")
    # The smallest member and the depth name a node.
    name = lambda conv, depth: F.struct(F.col(conv).alias("c"), depth.alias("d"))
    tree = nodes.select(
        name("conv", F.col("depth")).alias("id"), F.when(F.col("depth") > 0, name("parent", F.col("depth") - 1)).alias("parent"),
        "depth", (F.col("depth") - 1).alias("up"), "kids", F.when(F.col("kids") == 0, 1).otherwise(0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = subtree_totals(tree, ["leaves", "saved"]).select(F.col("id.c").alias("conv"), F.col("id.d").alias("depth"), "leaves", "saved")
    return nodes.join(totals, ["conv", "depth"]).select(
        F.col("conv").alias(key), "depth", F.col("parent").alias(f"parent_{key}"), "n_convs", F.col("kids").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
