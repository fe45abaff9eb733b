"""Language identification: known words first, then ever shorter character n-grams.

A known word counts with its log frequency in every language. An unseen word is scored by its
character n-grams: at each place by the longest n-gram the model knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.samples import bounded_sample
from topiclake.llm.tables import written
from topiclake.llm.textbatch import gram_hashes, mix, signed, slices, span_hashes, utf8

UNKNOWN = "und"
WORD = 0  # the level of whole words; levels 1 to LONGEST are n-grams of that length
LONGEST = 4
MOST_LANGUAGES = 500
SLICE = 1 << 20
_EDGE = np.uint64(0x5851F42D4C957F2D)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Whether each code point is a letter, and its lower-case form where that is one code point."""
    chars = [chr(i) for i in range(0x32400)]
    lower = np.arange(len(chars), dtype=np.uint32)
    for i, c in enumerate(chars):
        if c.isupper() and len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return np.array([c.isalpha() for c in chars]), lower


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scrambled lower-case code points, and start, end and text index of each run of letters."""
    buf, offsets = utf8(texts)
    points = np.frombuffer(buf.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((buf & 0xC0) != 0x80)])
    at = heads[offsets]
    is_letter, lower = _letters()
    points = np.minimum(points, len(lower) - 1)
    inside = is_letter[points]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(points))]
    begins[edge], ends[edge - 1] = inside[edge], inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return mix(lower[points]), start, end, np.searchsorted(at, start, "right") - 1


def _grams(codes: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of words with an edge mark on both sides, and the word of each.

    The n-gram at place i of a word starts at its i-th character, the leading mark being 0.
    """
    size = end - start + 2
    first = np.cumsum(size) - size
    flat = np.full(int(size.sum()), _EDGE)
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(flat)) - first[word]
    inner = (place > 0) & (place < size[word] - 1)
    flat[inner] = codes[(start[word] + place - 1)[inner]]
    grams = gram_hashes(flat, n, seed=n)
    grams = np.concatenate([grams, np.zeros(len(flat) - len(grams), np.uint64)])
    fits = place + n <= size[word]
    return np.where(fits, grams, np.uint64(0)), word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and n-gram counts of each language, summed up within each slice, one level after the other."""
    for part in slices(batches, limit=SLICE):
        codes, start, end, doc = letter_words(part.column("text"))
        names, lang = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for level in range(LONGEST + 1):
            if level == WORD:
                hashes, of = span_hashes(codes, start, end), lang[doc]
            else:
                hashes, word = _grams(codes, start, end, level)
                hashes, of = hashes[hashes != 0], lang[doc][word[hashes != 0]]
            for i, name in enumerate(names):
                key, count = np.unique(hashes[of == i], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), level, np.int32)), pa.array(signed(key)),
                     pa.repeat(pa.scalar(name, pa.string()), len(key)), pa.array(count)], ["level", "gram", "lang", "n"])


@dataclass
class LanguageModel:
    """For each level, sorted hashes and a row of log frequencies by language for each."""

    languages: list[str]
    keys: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]

    def look_up(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[level]
        if not len(keys):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes

    def word_scores(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(start), len(self.languages)))
        at, known = self.look_up(WORD, hashes)
        out[known] = self.logs[WORD][at[known]]
        rest = np.flatnonzero(~known)
        if len(rest):
            grams = {n: _grams(codes, start[rest], end[rest], n) for n in range(1, LONGEST + 1)}
            word = grams[1][1]
            open_, total, used = np.ones(len(word), bool), np.zeros((len(rest), len(self.languages))), np.zeros(len(rest))
            for n in range(LONGEST, 0, -1):
                at, found = self.look_up(n, grams[n][0])
                found &= open_ & (grams[n][0] != 0)
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(word[found], self.logs[n][at[found], k], len(rest))
                used += np.bincount(word[found], minlength=len(rest))
                open_ &= ~found
            out[rest] = total / np.maximum(used, 1)[:, None]
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text (ties: the first by name) and its probability."""
        codes, start, end, doc = letter_words(texts)
        some = np.bincount(doc, minlength=len(texts)) > 0
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        hashes = span_hashes(codes, start, end)
        _, one, of = np.unique(hashes, return_index=True, return_inverse=True)
        one_sorted = np.argsort(one)
        back = np.empty(len(one), int)
        back[one_sorted] = np.arange(len(one))
        one = one[one_sorted]
        scores = self.word_scores(codes, start[one], end[one], hashes[one])[back[of]]
        total = np.column_stack([np.bincount(doc, scores[:, k], len(texts)) for k in range(len(self.languages))])
        chance = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        chance = chance[np.arange(len(best)), best] / chance.sum(1)
        return (np.where(some, np.array(self.languages, object)[best], UNKNOWN), np.where(some, chance, 0.0))


def fit_language_model(examples: DataFrame, text: str = "text", lang: str = "lang",
                       largest: int = 60_000) -> LanguageModel:
    """Count words and character n-grams by language; keep the ``largest`` most telling of each level.

    An entry counts by its frequency in the language that uses it most, so that a rare language
    keeps its common words beside those of large ones.
    Rows whose text or language is null teach nothing. The counts are summed on the cluster and
    only the entries that are kept reach the driver: ``largest`` times the levels times the
    languages.
    """
    known = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    names = sorted(r[0] for r in known.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages to learn")
    if not names:
        return LanguageModel([], {}, {})
    counts = written(known.mapInArrow(_count, "level int, gram bigint, lang string, n bigint")
                     .groupBy("level", "gram").agg(*[F.sum(F.when(F.col("lang") == n, F.col("n")).otherwise(0))
                                                     .alias(f"n{i}") for i, n in enumerate(names)]), "gram_counts")
    columns = [f"n{i}" for i in range(len(names))]
    keys, logs = {}, {}
    sums = {r["level"]: r for r in counts.groupBy("level").agg(*[F.sum(c).alias(c) for c in columns]).collect()}
    for level in range(LONGEST + 1):
        share = F.array_max(F.array(*[F.col(c) / max(sums[level][c] if level in sums else 1, 1) for c in columns]))
        rows = (counts.where(F.col("level") == level).orderBy(share.desc(), "gram").limit(largest).toPandas())
        gram = rows["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(gram)
        n = rows[columns].to_numpy(float)[order]
        keys[level], logs[level] = gram[order], np.log((n + 0.5) / (n.sum(0) + 0.5 * max(len(n), 1)))
    return LanguageModel(names, keys, logs)


def identify_language(documents: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text",
                      lang: str = "lang", sample_rows: int = 20_000) -> DataFrame:
    """Predict the language of every text from ``examples`` (key, text, lang).

    The model is fitted on at most ``sample_rows`` examples, those with the smallest hashes of
    their key. A text that is null or has no letter is ``und`` with score 0, and so is every
    text when there is nothing to learn from. Returns (key, lang_pred, score), one row per
    document, extra columns ignored.
    """
    rows = examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    last = bounded_sample(rows.select(key), key, sample_rows).agg(F.max(F.xxhash64(key))).first()[0]
    sample = rows.where(F.xxhash64(key) <= F.lit(last))
    model = documents.sparkSession.sparkContext.broadcast(fit_language_model(sample, text, lang))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, SLICE):
            best, score = model.value.predict(part.column(text))
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(best, pa.string()), pa.array(score)],
                                             [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
