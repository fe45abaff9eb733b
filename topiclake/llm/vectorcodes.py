"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All parts at one position are sorted along a Hilbert curve and stored as flat blocks of whole
numbers, each with the box that holds its points and their sum. A round of fitting compares the
entries with a block's box first: an entry that is farther from every point of the box than some
other entry cannot be the nearest one. Where one entry is left, the block's sum is all that is
needed; elsewhere the points are compared with the few entries left, in exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.tables import written

BLOCK = 512

Codebooks = list[list[list[int]]]


def hilbert_keys(points: np.ndarray, low: int, high: int) -> np.ndarray:
    """The place of each point (a row of whole numbers) on a Hilbert curve over the cube from low to high.

    The key has 62 bits at most: points with many components are placed by their first ones.
    """
    axes = min(points.shape[1], 62)
    bits = max(1, min(16, 62 // max(axes, 1)))
    x = ((points[:, :axes].T - low) * ((1 << bits) - 1) // max(high - low, 1)).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        one, below = 1 << bit, (1 << bit) - 1
        for i in range(axes):
            set_ = (x[i] & one) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[i] ^= np.where(i > 0, swap, 0)
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[axes - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0) if axes else 0
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | ((x[i] ^ turn) >> bit & 1)
    return key


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to some point of a box, in ascending order; ties stay."""
    near = np.maximum(np.maximum(low - entries, entries - high), 0)
    far = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((near * near).sum(1) <= (far * far).sum(1).min())


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries, and the squared distance to it."""
    away = points[:, None, :] - entries[None]
    far = np.einsum("ijk,ijk->ij", away, away)
    best = far.argmin(1)
    return best, far[np.arange(len(points)), best]


def _points(block: dict) -> np.ndarray:
    return np.frombuffer(block["points"], np.int32).reshape(block["n"], -1).astype(np.int64)


def flat_blocks(rows: DataFrame, parts: int, width: int) -> DataFrame:
    """Cut vectors (row, x) into parts, sort these along the curve and store them in blocks."""
    low, high = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    low, high = low or 0, high or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, parts, width)
            for p in range(parts):
                points = np.ascontiguousarray(x[:, p], np.int32)
                raw = pa.array([r.tobytes() for r in points], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), p, np.int32)), pa.array(hilbert_keys(points.astype(np.int64), low, high)),
                     batch.column("row"), raw], ["part", "place", "row", "point"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, row = batch.column("part").to_numpy(), batch.column("row").to_numpy()
            found = []
            for first, last in _runs(part):
                for a in range(first, last, BLOCK):
                    b = min(a + BLOCK, last)
                    raw = b"".join(batch.column("point").slice(a, b - a).to_pylist())
                    points = np.frombuffer(raw, np.int32).reshape(b - a, width).astype(np.int64)
                    found.append({"part": int(part[a]), "n": b - a, "low": points.min(0).tolist(), "high": points.max(0).tolist(),
                                  "total": points.sum(0).tolist(), "rows": row[a:b].astype(np.int64).tobytes(), "points": raw})
            if found:
                yield pa.RecordBatch.from_pylist(found, kept)

    kept = pa.schema([("part", pa.int32()), ("n", pa.int32()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())),
                      ("total", pa.list_(pa.int64())), ("rows", pa.binary()), ("points", pa.binary())])
    order = ["part", "place", "row"]  # the row parts equal points, so that a crowd of copies is dealt to many tasks
    return written(
        rows.select("row", "x").mapInArrow(cut, "part int, place bigint, row bigint, point binary")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(pack, "part int, n int, low array<bigint>, high array<bigint>, total array<bigint>, rows binary, points binary"),
        "vector_blocks")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def refit(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """One round: each entry becomes the mean of the parts nearest to it, rounded down.

    Every task sums up its blocks; what reaches the driver are the sums of the codebooks' size.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [np.array(b, np.int64) for b in codebooks]
        many = [np.zeros(len(b), np.int64) for b in books]
        total = [np.zeros_like(b) for b in books]
        for batch in batches:
            for block in batch.to_pylist():
                p = block["part"]
                left = shortlist(np.array(block["low"]), np.array(block["high"]), books[p])
                if len(left) == 1:
                    many[p][left[0]] += block["n"]
                    total[p][left[0]] += np.array(block["total"])
                else:
                    points = _points(block)
                    which = left[nearest(points, books[p][left])[0]]
                    many[p] += np.bincount(which, minlength=len(books[p]))
                    np.add.at(total[p], which, points)
        yield pa.RecordBatch.from_pylist(
            [{"part": p, "entry": e, "at": -1, "value": int(many[p][e])} for p in range(len(books)) for e in range(len(many[p]))]
            + [{"part": p, "entry": e, "at": i, "value": int(v)} for p in range(len(books)) for e in range(len(many[p])) if many[p][e]
               for i, v in enumerate(total[p][e])],
            pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("at", pa.int32()), ("value", pa.int64())]))

    found = {(r.part, r.entry, r.at): int(r.value)
             for r in blocks.mapInArrow(sums, "part int, entry int, at int, value bigint").groupBy("part", "entry", "at")
             .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}
    return [[[found[p, e, i] // found[p, e, -1] for i in range(len(entry))] if found.get((p, e, -1)) else entry
             for e, entry in enumerate(book)] for p, book in enumerate(codebooks)]


def nearest_entries(blocks: DataFrame, codebooks: Codebooks) -> DataFrame:
    """(row, part, code, away) for every part of every vector; ``away`` is the squared distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [np.array(b, np.int64) for b in codebooks]
        for batch in batches:
            for block in batch.to_pylist():
                book = books[block["part"]]
                left = shortlist(np.array(block["low"]), np.array(block["high"]), book)
                which, away = nearest(_points(block), book[left])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(block["rows"], np.int64)), pa.array(np.full(block["n"], block["part"], np.int32)),
                     pa.array(left[which].astype(np.int32)), pa.array(away)], ["row", "part", "code", "away"])

    return blocks.mapInArrow(assign, "row bigint, part int, code int, away bigint")


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Give every vector one code for each of its ``parts``, by codebooks fitted to all vectors.

    Components become whole numbers, floor(scale * x). A codebook starts as the parts of the
    vectors with the smallest keys (null keys last, equal keys by their numbers) and is refitted
    ``rounds`` times over all vectors. Vectors that are null or hold null or non-finite components
    are left out. Shorter vectors, and lengths that do not divide, are filled up with zeros.
    Numbers too large for exact sums of squares in 64 bits (beyond 134 million for 64 components)
    are cut to that bound. Repeated rows each count and each get a code.

    Returns (key, columns of ``keep``, codes, error) and the codebooks by part, entry and place.
    Without any vector left, there are no rows and no entries.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = vectors.where(F.col(vector).isNotNull() & finite)
    width = max(1, -(-(sound.agg(F.max(F.size(vector))).first()[0] or 0) // parts))
    bound = float(isqrt((1 << 62) // (width * parts)) // 2)
    numbers = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(bound)), F.lit(-bound))).cast("int"))
    filled = F.slice(F.concat(numbers, F.array_repeat(F.lit(0), width * parts)), 1, width * parts)
    rows = written(sound.select(F.monotonically_increasing_id().alias("row"), F.struct(key, *keep).alias("kept"), filled.alias("x")),
                   "whole_number_vectors")
    first = [r.x for r in rows.orderBy(F.col(f"kept.{key}").asc_nulls_last(), "x").limit(entries).select("x").collect()]
    codebooks = [[x[p * width:(p + 1) * width] for x in first] for p in range(parts)]
    blocks = flat_blocks(rows, parts, width)
    for _ in range(rounds if first else 0):
        before, codebooks = codebooks, refit(blocks, codebooks)
        if codebooks == before:  # so they would stay in all further rounds
            break
    codes = (nearest_entries(blocks, codebooks).groupBy("row")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("part", "code"))), lambda c: c["code"]).alias("codes"),
                  F.sum("away").alias("error")))
    return rows.select("row", "kept").join(codes, "row").select("kept.*", "codes", "error"), codebooks
