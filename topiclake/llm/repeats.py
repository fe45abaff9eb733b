"""Remove passages that an earlier document already holds.

A passage repeats when a window of words also starts in a document with a smaller key. The
corpus is searched with full-text indexes, one per shard. So that equal windows meet in one
shard, every window is sent by its anchor: the word group inside it with the smallest hash.
Neighbouring windows mostly share their anchor and travel as one piece of text. Only anchors
found in two documents or more can hide a repeat; all other text is never sent or indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.fmindex import WordIndex, range_minimum
from topiclake.llm.tables import discard, written
from topiclake.llm.textbatch import (Words, gram_hashes, signed, slices, span_hashes, split_words, starts_inside,
                                     word_hashes)

ANCHOR = 4
MOST_WINDOWS = 62  # of one piece, so that they fit the bits of a long
CROWDED = 10_000
SHARD_ANCHORS = 400_000


def window_anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window and the smallest hash of a word group inside it."""
    at = starts_inside(words, window)
    low = gram_hashes(hashes, min(ANCHOR, window))
    want, width = window - min(ANCHOR, window) + 1, 1
    while width * 2 <= want:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    if want > width and len(low):
        low = np.minimum(low[:len(low) - (want - width)], low[want - width:])
    return at, low[at]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            at, anchor = window_anchors(words, word_hashes(words), window)
            doc = words.doc[at]
            first = _runs(doc, anchor)
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(doc[first])), pa.array(signed(anchor[first]))],
                                             ["id", "anchor"])
    return run


def _pieces(window: int):
    """Cut texts into pieces around the anchors listed for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            hashes = word_hashes(words)
            at, anchor = window_anchors(words, hashes, window)
            doc, anchor = words.doc[at], signed(anchor)
            wanted, crowded = np.zeros(len(at), bool), np.zeros(len(at), bool)
            spans = np.searchsorted(doc, np.arange(part.num_rows + 1))
            for name, flag in (("shared", wanted), ("crowded", crowded)):
                listed = part.column(name)
                for i in np.flatnonzero(np.diff(listed.offsets.to_numpy())):
                    span = slice(spans[i], spans[i + 1])
                    flag[span] = np.isin(anchor[span], listed[i].values.to_numpy(zero_copy_only=False))
            at, anchor, doc, crowded = at[wanted], anchor[wanted], doc[wanted], crowded[wanted]
            if not len(at):
                continue
            apart = np.where(crowded, np.arange(len(at)), -1)
            begin = _runs(doc, anchor, np.arange(len(at)) - at, apart)
            place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
            begin = np.flatnonzero(place % MOST_WINDOWS == 0)
            many = np.diff(np.append(begin, len(at)))
            first, last = at[begin], at[begin] + many + window - 1
            key = signed(span_hashes(hashes, first, last))
            route = np.where(crowded[begin], key, anchor[begin])
            start, end = words.start[first], words.end[last - 1]
            raw = words.buf.tobytes()
            body = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(doc[begin])), pa.array(first - words.first[doc[begin]]),
                 pa.array(many), pa.array(route), pa.array(key), body], ["id", "first", "many", "route", "key", "body"])
    return run


def search_shard(bodies: pa.Array, owner: np.ndarray, window: int) -> np.ndarray:
    """For each distinct piece, a bit per window that also starts in a piece of an earlier owner."""
    words = split_words(bodies)
    sizes = words.end - words.start
    at = np.repeat(words.start - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes),
                                               [None, pa.py_buffer(offsets), pa.py_buffer(words.buf[at])])
    codes = spelled.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    text = np.zeros(len(codes) + len(bodies) + 1, np.int64)
    text[np.arange(len(codes)) + words.doc + 1] = codes  # a 0 before each piece and at the end
    index = WordIndex(text, max(16, window))
    piece = np.concatenate([np.repeat(np.arange(len(bodies)), words.counts + 1), [len(bodies) - 1]])
    first = starts_inside(words, window)
    doc = words.doc[first]
    low, high = index.runs(first + doc + 1, window)
    many = np.flatnonzero(high - low > 1)
    earlier = np.zeros(len(first), bool)
    earlier[many] = range_minimum(owner[piece][index.order], low[many], high[many]) < owner[doc[many]]
    bit = np.left_shift(np.int64(1), first - words.first[doc])
    out = np.zeros(len(bodies), np.int64)
    np.bitwise_or.at(out, doc[earlier], bit[earlier])
    return out


def _search(window: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        body = group.column("body").combine_chunks().cast(pa.string())
        owner = group.column("owner").to_numpy()
        again = search_shard(body, owner, window)
        return pa.table({"route": group.column("route"), "key": group.column("key"), "owner": group.column("owner"),
                         "again": pa.array(again)})
    return run


def _cut(window: int):
    """Remove the covered words and the white space after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            words = split_words(texts)
            cover, end = np.zeros(len(words.start) + 1, np.int64), len(words.start)
            found = part.column("found")
            lengths = np.diff(found.offsets.to_numpy())
            flat = found.flatten()
            first = flat.field("first").to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], lengths)
            bits = flat.field("again").to_numpy(zero_copy_only=False)
            for b in range(MOST_WINDOWS):
                on = first[(bits >> b) & 1 == 1] + b
                np.add.at(cover, on, 1)
                np.add.at(cover, np.minimum(on + window, end), -1)
            hit = np.cumsum(cover)[:-1] > 0
            removed = np.bincount(words.doc[hit], minlength=part.num_rows)
            new = texts.to_pylist() if removed.any() else None
            for i in np.flatnonzero(removed):
                a, b, stop = words.first[i], words.first[i + 1], words.offsets[i + 1]
                keep = np.ones(stop - words.offsets[i], bool)
                borders = np.append(words.start[a:b], stop) - words.offsets[i]
                keep[borders[0]:] = np.repeat(~hit[a:b], np.diff(borders))
                new[i] = words.buf[words.offsets[i]:stop][keep].tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), texts if new is None else pa.array(new, pa.string()), pa.array(words.counts),
                 pa.array(removed)], ["id", "text", "n_words", "n_removed"])
    return run


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller key.

    Words are cut at ASCII white space and compared exactly. Windows are judged on the input,
    so a chain of copies keeps only its first. Texts of fewer than ``window`` words, empty and
    null texts stay as they are. Keys must be whole numbers, unique and not null; rows with a
    null key are kept unchanged. Returns (key, text, n_words, n_removed), one row per document.
    """
    docs = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    anchors = written(docs.where("id is not null").mapInArrow(_anchors(window), "id bigint, anchor bigint"), "anchors")
    shards = anchors.count() // SHARD_ANCHORS + 1
    shared = (anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
              .where("a < b").select("anchor", (F.col("n") > CROWDED).alias("crowded")))
    listed = written(anchors.join(shared, "anchor").groupBy("id")
                     .agg(F.collect_set("anchor").alias("shared"),
                          F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")), "shared_anchors")
    discard(anchors)
    pieces = (docs.join(listed, "id")
              .mapInArrow(_pieces(window), "id bigint, first bigint, many bigint, route bigint, key bigint, body binary"))
    distinct = written(pieces.groupBy("route", "key").agg(F.min("id").alias("owner"), F.first("body").alias("body"))
                       .withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(shards))), "pieces")
    searched = written(distinct.groupBy("shard").applyInArrow(
        _search(window), "route bigint, key bigint, owner bigint, again bigint"), "searched_pieces")
    discard(distinct)
    found = written(pieces.select("id", "first", "many", "route", "key").join(searched, ["route", "key"])
                    .select("id", "first", F.when(F.col("id") > F.col("owner"), F.expr("shiftleft(1L, cast(many as int)) - 1"))
                            .otherwise(F.col("again")).alias("again"))
                    .where("again <> 0").groupBy("id").agg(F.collect_list(F.struct("first", "again")).alias("found")), "repeats")
    discard(searched, listed)
    kind = documents.schema[key].dataType.simpleString()
    return (docs.join(found, "id", "left")
            .select("id", "text", F.coalesce("found", F.array().cast("array<struct<first:bigint,again:bigint>>")).alias("found"))
            .mapInArrow(_cut(window), "id bigint, text string, n_words bigint, n_removed bigint")
            .select(F.col("id").cast(kind).alias(key), F.col("text").alias(text), "n_words", "n_removed"))
