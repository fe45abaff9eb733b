"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Fitting is online: one pass over the texts after another, with a learning rate of its own for
every weight and an L1 penalty that keeps most weights at exactly zero (follow the regularised
leader). Only the weights that are left are sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.samples import bounded_sample
from topiclake.llm.textbatch import ALNUM_WORDS, gram_hashes, mix, slices, split_words, word_hashes

BITS = 20
STEMS = (4, 6)  # bytes; words of one stem share what is learned of its other forms


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, slot) of every word, stem, pair of neighbours and pair with one word between."""
    words = split_words(texts, ALNUM_WORDS)
    hashes, doc = word_hashes(words, lower=True), words.doc
    near, apart = gram_hashes(hashes, 2), mix(hashes[:-2] ^ mix(hashes[2:]))
    found = [(doc, hashes)]
    for size in STEMS:
        longer = words.end - words.start > size
        stem = replace(words, start=words.start[longer], end=words.start[longer] + size)
        found.append((doc[longer], mix(word_hashes(stem, lower=True) + np.uint64(size))))
    for step, grams in ((1, near), (2, apart)):
        inside = doc[step:] == doc[:-step]
        found.append((doc[step:][inside], grams[inside]))
    return (np.concatenate([d for d, _ in found]),
            (np.concatenate([h for _, h in found]) >> np.uint64(64 - BITS)).astype(np.int32))


def fit_ftrl(rows: list[tuple[np.ndarray, int]], passes: int = 5, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 8.0, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights per slot and the intercept. ``rows`` holds (distinct slots, label 0 or 1)."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i):
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0.0, w)

    for _ in range(passes):
        for slots, label in rows:
            i = np.append(slots, size)
            w = weights(i)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            squared = slope * slope
            z[i] += slope - (np.sqrt(n[i] + squared) - np.sqrt(n[i])) / alpha * w
            n[i] += squared
    final = weights(np.arange(size + 1))
    return final[:-1], float(final[-1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, order = [], []
    for part in slices(batches):
        doc, slots = hashed_grams(part.column("text"))
        cell = np.unique(doc.astype(np.int64) << BITS | slots)
        cuts = np.searchsorted(cell >> BITS, np.arange(part.num_rows + 1))
        slots = (cell & ((1 << BITS) - 1)).astype(np.int32)
        order += part.column("turn").to_pylist()
        rows += [(slots[a:b], y) for a, b, y in zip(cuts, cuts[1:], part.column("label").to_pylist())]
    rows = [rows[i] for i in np.argsort(np.array(order, np.int64), kind="stable")]
    weights, base = fit_ftrl(rows)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], base))],
                                     ["slot", "weight"])


def score_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "label", sample_rows: int = 20_000) -> DataFrame:
    """Score every text between 0 and 1: the probability that it is toxic.

    ``labels`` holds (key, label 0 or 1); rows with a null in either are left out. Fitting
    uses at most ``sample_rows`` of them, in the order of a hash of their key, and runs in one
    task. Empty and null texts, and all texts if nothing is labelled, get the score of a text
    without words. Returns (key, score), one row per document, extra columns ignored.
    """
    spark = documents.sparkSession
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropna()
    chosen = F.broadcast(bounded_sample(known, "_key", sample_rows))  # two numbers for each of the sample's rows
    fitted = (documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(chosen, "_key")
              .select("text", "label", F.xxhash64("_key").alias("turn"))
              .repartition(1).mapInArrow(_fit, "slot bigint, weight double").toPandas())
    weights, base = np.zeros(1 << BITS, np.float32), 0.0
    if len(fitted):
        slot, weight = fitted["slot"].to_numpy(), fitted["weight"].to_numpy()
        weights[slot[slot >= 0]], base = weight[slot >= 0], float(weight[slot < 0][0])
    model = spark.sparkContext.broadcast((np.flatnonzero(weights), weights[np.flatnonzero(weights)], base))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, start = model.value
        table = np.zeros(1 << BITS)
        table[used] = values
        for part in slices(batches, text):
            doc, slots = hashed_grams(part.column(text))
            counts = table[slots] != 0
            cell = np.unique(doc[counts].astype(np.int64) << BITS | slots[counts])
            logit = start + np.bincount(cell >> BITS, table[cell & ((1 << BITS) - 1)], part.num_rows)
            score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(score)], [key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")
