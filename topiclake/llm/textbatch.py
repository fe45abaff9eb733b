"""Word splitting and hashing over Arrow batches of texts, vectorised in numpy.

All functions work on the UTF-8 bytes of a bounded slice of rows, so memory follows
the slice, not the partition. A null text has no bytes and no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_WHITE = np.ones(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words cut at ASCII white space.
WHITE_SPACE_WORDS = _WHITE
_ALNUM = np.zeros(256, bool)
_ALNUM[0x30:0x3A] = _ALNUM[0x41:0x5B] = _ALNUM[0x61:0x7B] = _ALNUM[0x80:] = True
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALNUM_WORDS = _ALNUM

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (splitmix64)."""
    x = x.astype(np.uint64) + _GOLD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256))
_PLACE = mix(np.arange(1000, 1000 + 4096)) | np.uint64(1)


@dataclass
class Words:
    """Words of some texts: byte ranges in ``buf`` and each text's range of words."""

    buf: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` text bytes; one row is never cut."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size.astype(np.int64)) // limit
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buf[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, kind: np.ndarray = WHITE_SPACE_WORDS) -> Words:
    """Find the words of every text; ``kind`` says which bytes belong to words."""
    buf, offsets = utf8(texts)
    inside = kind[buf]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(buf))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(buf, offsets, start, end, np.searchsorted(start, offsets))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of scrambled codes; the ranges ascend and do not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    at = place + np.repeat(start, size)
    far = place >= len(_PLACE)
    weight = _PLACE[np.where(far, 0, place)]
    if far.any():
        weight[far] = mix(place[far]) | np.uint64(1)
    total = np.add.reduceat(codes[at] * weight, first)
    return mix(total ^ (size.astype(np.uint64) * _GOLD))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, of its ASCII lower-case form if asked."""
    return span_hashes(BYTE_CODES[LOWER[words.buf] if lower else words.buf], words.start, words.end)


def gram_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring items, runs over text borders included."""
    many = len(hashes) - n + 1
    if many <= 0:
        return np.zeros(0, np.uint64)
    factor = mix(np.arange(n) + 7919 * (seed + 1)) | np.uint64(1)
    total = np.zeros(many, np.uint64)
    for i in range(n):
        total += hashes[i:i + many] * factor[i]
    return mix(total)


def starts_inside(words: Words, n: int) -> np.ndarray:
    """The indexes of words at which a run of ``n`` words of one text starts."""
    if len(words.start) < n:
        return np.zeros(0, np.int64)
    at = np.arange(len(words.start) - n + 1)
    doc = words.doc
    return at[doc[at] == doc[at + n - 1]]


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return x.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list array with the given lengths over flat values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
