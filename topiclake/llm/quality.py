"""Text quality scores from an additive model with pairwise terms.

The model is a sum of lookup tables, one per feature and one per chosen pair of features.
Boosting visits the features in turn and adds a shallow tree of one feature to its table each
time, so every table stays readable on its own. A score is a sum of bin values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.samples import bounded_sample
from topiclake.llm.tables import written
from topiclake.llm.textbatch import Words, mix, slices, split_words, word_hashes

FEATURES = [
    "bytes", "words", "word_length", "upper", "digits", "stops", "symbols", "beyond_ascii", "white",
    "lines", "distinct_words", "distinct_pairs", "repeats_last", "top_word", "short_words", "long_words",
    "distinct_lines", "stops_per_word", "symbols_per_word", "upper_words",
]

_CLASS = {
    "upper": list(range(0x41, 0x5B)), "digits": list(range(0x30, 0x3A)),
    "stops": [ord(c) for c in ".,;:?'\"()-"], "white": [0x20, *range(9, 14)], "lines": [10],
    "beyond_ascii": list(range(0x80, 0x100)),
}
_CLASS["symbols"] = [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in _CLASS["stops"]]


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)


def _distinct(doc: np.ndarray, keys: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each text, and how often its most frequent key occurs."""
    most = np.zeros(docs)
    if not len(keys):
        return np.zeros(docs), most
    own = mix(keys + mix(doc))
    order = np.argsort(own)
    first = np.flatnonzero(np.concatenate([[True], own[order][1:] != own[order][:-1]]))
    at = doc[order[first]]
    np.maximum.at(most, at, np.diff(np.append(first, len(order))))
    return np.bincount(at, minlength=docs).astype(float), most


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty or null text gives zeros."""
    words: Words = split_words(texts)
    docs, n, size = len(texts), words.counts.astype(float), np.diff(words.offsets).astype(float)
    doc, hashes, length = words.doc, word_hashes(words), words.end - words.start
    chars = {}
    for name, members in _CLASS.items():
        table = np.zeros(256, bool)
        table[members] = True
        chars[name] = _per_text(table[words.buf], words.offsets)
    some, byte = np.maximum(n, 1), np.maximum(size, 1)
    by_doc = lambda mask: np.bincount(doc[mask], minlength=docs).astype(float)
    same = np.zeros(len(doc), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    pairs = mix(hashes[:-1]) + hashes[1:]
    inner = doc[1:] == doc[:-1]
    distinct, most = _distinct(doc, hashes, docs)
    first = words.buf[words.start]
    keep_lines = np.ones(256, bool)
    keep_lines[10] = False
    lines = split_words(texts, keep_lines)
    columns = {
        "bytes": np.log1p(size), "words": np.log1p(n), "word_length": np.bincount(doc, length, docs) / some,
        "distinct_words": distinct / some, "top_word": most / some, "repeats_last": by_doc(same) / some,
        "distinct_pairs": _distinct(doc[1:][inner], pairs[inner], docs)[0] / np.maximum(n - 1, 1),
        "short_words": by_doc(length <= 2) / some, "long_words": by_doc(length >= 15) / some,
        "distinct_lines": _distinct(lines.doc, word_hashes(lines), docs)[0] / np.maximum(lines.counts, 1),
        "stops_per_word": chars["stops"] / some, "symbols_per_word": chars["symbols"] / some,
        "upper_words": by_doc((first >= 0x41) & (first < 0x5B)) / some,
    } | {k: v / byte for k, v in chars.items()}
    return np.column_stack([columns[k] for k in FEATURES])


def feature_table(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, features array<double>) for every row of ``documents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            values = text_features(part.column(text))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.RecordBatch.from_arrays([part.column(key), flat.cast(pa.list_(pa.float64()))], [key, "features"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, features array<double>")


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table of bin values per feature, and tables for pairs."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def logit(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, f], "right")]
        for (f, g), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[f], x[:, f], "right"),
                           np.searchsorted(self.coarse[g], x[:, g], "right")]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x), -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def _leaf(g, h, smooth):
    return g / (h + smooth)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Values per bin of a tree that cuts one feature's bins greedily into ``leaves`` ranges."""
    cuts = [0, len(g)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gain = (left_g ** 2 / (left_h + smooth) + (all_g - left_g) ** 2 / (all_h - left_h + smooth)
                    - all_g ** 2 / (all_h + smooth))
            k = int(np.argmax(gain))
            best = max(best, (float(gain[k]), a + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum(), smooth)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features once: its gain and its value per pair of bins."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    def parts(c):
        a, row, col, every = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return a, row - a, col - a, every - row - col + a
    gain = sum(x ** 2 / (y + smooth) for x, y in zip(parts(cg), parts(ch)))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = np.empty(g.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for cols in (slice(0, j + 1), slice(j + 1, None)):
            value[rows, cols] = _leaf(g[rows, cols].sum(), h[rows, cols].sum(), smooth)
    return float(gain[i, j]), value


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 64,
                 pair_bins: int = 12, pairs: int = 8, pair_rounds: int = 40, leaves: int = 3,
                 smooth: float = 5.0) -> AdditiveModel:
    """Boost single features in turn, then the pairs that explain most of what is left."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    edges = [_edges(x[:, f], bins) for f in range(x.shape[1])]
    coarse = [_edges(x[:, f], pair_bins) for f in range(x.shape[1])]
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(base, edges, tables, coarse, {})
    if not len(y):
        return model
    binned = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(edges)]
    rough = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(coarse)]
    logit = np.full(len(y), base)

    def slopes():
        p = 1 / (1 + np.exp(-logit))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, b in enumerate(binned):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(tables[f])), np.bincount(b, h, len(tables[f])), leaves, smooth)
            tables[f] += step
            logit += step[b]

    def grids(f, g, slope, curve):
        shape = (len(coarse[f]) + 1, len(coarse[g]) + 1)
        cell = rough[f] * shape[1] + rough[g]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (slope, curve)]

    slope, curve = slopes()
    gains = {p: _quadrants(*grids(*p, slope, curve), smooth)[0] for p in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.pairs.update({(f, g): np.zeros((len(coarse[f]) + 1, len(coarse[g]) + 1)) for f, g in chosen})
    for _ in range(pair_rounds):
        for f, g in chosen:
            step = rate * _quadrants(*grids(f, g, *slopes()), smooth)[1]
            model.pairs[f, g] += step
            logit += step[rough[f], rough[g]]
    return model


def score_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "label", sample_rows: int = 20_000) -> DataFrame:
    """Score every text between 0 and 1: the probability that it is of good quality.

    ``labels`` holds (key, label 0 or 1) of the rows to learn from; rows with a null key or
    label are left out, and a key labelled more than once counts each time. At most
    ``sample_rows`` labelled rows are used for fitting. Only the text decides a score; empty
    and null texts get the score of a text without words. Without labels every score is 0.5.
    Returns (key, score), one row per document, extra columns ignored.
    """
    features = written(feature_table(documents, key, text), "quality_features")
    known = labels.select(key, F.col(label).cast("int").alias("_y")).dropna()
    rows = bounded_sample(known.join(features, key), key, sample_rows).select("_y", "features").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    model = features.sparkSession.sparkContext.broadcast(fit_additive(x, rows["_y"].to_numpy(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            flat = part.column("features").flatten().to_numpy(zero_copy_only=False)
            score = model.value.score(flat.reshape(part.num_rows, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(score)], [key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return features.mapInArrow(run, f"`{key}` {kind}, score double")
