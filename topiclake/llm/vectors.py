"""Near-duplicate vectors by Euclidean hashing of normalised vectors.

Each vector is projected onto random directions and the projections are cut into steps; a few
steps together name a bucket. Near vectors share a bucket in at least one of several tables
with high probability. Every pair found is then checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.components import components
from topiclake.llm.tables import written
from topiclake.llm.textbatch import mix, signed

BLOCK = 4096


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def bucket_keys(x: np.ndarray, table: int, hashes: int, width: float, seed: int = 17) -> np.ndarray:
    """The bucket of each unit vector in one table."""
    draw = np.random.default_rng([seed, table, x.shape[1]])
    steps = np.floor((x @ draw.standard_normal((x.shape[1], hashes)) + draw.uniform(0, width, hashes)) / width)
    key = np.full(len(x), table, np.uint64)
    for i in range(hashes):
        key = mix(key ^ steps[:, i].astype(np.int64).view(np.uint64))
    return key


def near_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 group: str = "label", tables: int = 24, hashes: int = 8, width: float = 0.8) -> DataFrame:
    """Link vectors of one group whose cosine is ``threshold`` or more.

    Vectors link only within an equal, non-null ``group``. Null, empty and zero vectors and
    those with null or non-finite components link with nothing; vectors of different lengths
    never link. Equal vectors are merged before pairs are built, so a crowd of copies costs
    one row. At a cosine of 0.98 the default tables find a pair with probability 0.98, and
    nearer pairs more surely. Returns (key, n_links, component_id, kept), one row per input
    row: the number of other vectors linked directly, the smallest key reachable by links, and
    whether that is the row itself.
    """
    total = F.aggregate(vector, F.lit(0.0), lambda a, x: a + F.abs(x.cast("double")))
    sound = (F.col(group).isNotNull() & (F.size(vector) > 0) & total.isNotNull() & ~F.isnan(total)
             & (total > 0) & (total < F.lit(float("inf"))))
    keyed = vectors.select(F.col(key).alias("id"), F.col(group).alias("g"), F.col(vector).alias("v"),
                           F.when(sound, F.xxhash64(vector)).alias("h"),
                           F.when(sound, F.xxhash64(F.lit(1), vector)).alias("i"))
    same = ["g", "h", "i"]
    classes = written(keyed.where("h is not null").groupBy(*same)
                      .agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v")), "vector_classes")
    kind = {f.name: f.dataType.simpleString() for f in classes.schema}

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x = _unit(_matrix(part.column("v")))
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("g"), pa.array(signed(bucket_keys(x, t, hashes, width)))],
                        ["id", "g", "bucket"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                size = np.diff(part.column("v").offsets.to_numpy())
                close = np.zeros(part.num_rows, bool)
                for n in np.unique(size):
                    rows = np.flatnonzero(size == n)
                    some = part.take(pa.array(rows))
                    close[rows] = (_unit(_matrix(some.column("v"))) * _unit(_matrix(some.column("w")))).sum(1) >= threshold
                yield part.filter(pa.array(close)).select(["a", "b", "na", "nb"])

    placed = classes.select("id", "g", "v").mapInArrow(buckets, f"id {kind['id']}, g {kind['g']}, bucket bigint")
    left, right = placed.withColumnRenamed("id", "a"), placed.withColumnRenamed("id", "b")
    pairs = left.join(right, ["g", "bucket"]).where("a < b").select("a", "b").distinct()
    one = classes.select(F.col("id").alias("a"), F.col("v"), F.col("n").alias("na"))
    two = classes.select(F.col("id").alias("b"), F.col("v").alias("w"), F.col("n").alias("nb"))
    links = written(pairs.join(one, "a").join(two, "b").where(F.size("v") == F.size("w")).select("a", "b", "v", "w", "na", "nb")
                    .mapInArrow(exact, f"a {kind['id']}, b {kind['id']}, na bigint, nb bigint"), "vector_links")
    near = (links.select(F.col("a").alias("id"), F.col("nb").alias("n"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("na").alias("n"))).groupBy("id").agg(F.sum("n").alias("near")))
    merged = (classes.drop("v").join(near, "id", "left").join(components(links.select("a", "b")), "id", "left")
              .select(*same, (F.col("n") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("c")))
    return (keyed.drop("v").join(merged, same, "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("c", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
