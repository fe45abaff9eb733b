"""The pieces of a SentencePiece model as tries over bytes, and texts cut where no piece reaches across."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from topiclake.llm.textbatch import BYTE_CODES, span_hashes, utf8

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how a model spells the space


@dataclass(frozen=True)
class Vocabulary:
    """Spelling and log probability of every piece that can stand for text (others: no bytes)."""

    spelling: tuple[bytes, ...]
    score: tuple[float, ...]


def load_vocabulary(path: str, ranked: bool = True) -> Vocabulary:
    """Read the pieces of a model file on the driver.

    A merge model only ranks its pieces; ``ranked`` then gives them probabilities that fall with
    the rank (Zipf's law). Single bytes that no piece spells stand last.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spelling, score, rank = [], [], 0
    known = {n.replace(SPACE, " ").encode() for i, n in enumerate(names) if not model.is_byte(i)}
    lowest = -np.log(len(names) * 256.0)
    for i, name in enumerate(names):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelling.append(b"")
            score.append(0.0)
        elif model.is_byte(i):
            byte = bytes([int(name[3:5], 16)])
            spelling.append(b"" if byte in known else byte)
            score.append(float(lowest))
        else:
            spelling.append(name.replace(SPACE, " ").encode())
            score.append(float(-np.log(rank + 10.0) - np.log(np.log(len(names)))) if ranked else model.get_score(i))
            rank += 1
    return Vocabulary(tuple(spelling), tuple(score))


@dataclass
class Trie:
    """``step[node, byte]`` is the next node or 0; ``piece[node]`` the piece that ends there or -1."""

    step: np.ndarray
    piece: np.ndarray
    score: np.ndarray


@lru_cache(maxsize=2)
def trie(vocabulary: Vocabulary, backward: bool = False) -> Trie:
    """The pieces by their bytes from the first on, or from the last on."""
    nodes, ends = [{}], [-1]
    for i, spelled in enumerate(vocabulary.spelling):
        at = 0
        for byte in reversed(spelled) if backward else spelled:
            if byte not in nodes[at]:
                nodes[at][byte] = len(nodes)
                nodes.append({})
                ends.append(-1)
            at = nodes[at][byte]
        if at and ends[at] < 0:
            ends[at] = i
    step = np.zeros((len(nodes), 256), np.int32)
    for i, after in enumerate(nodes):
        if after:
            step[i, list(after)] = list(after.values())
    piece = np.array(ends, np.int32)
    return Trie(step, piece, np.where(piece >= 0, np.array(vocabulary.score)[piece], 0.0))


@lru_cache(maxsize=2)
def _joined(vocabulary: Vocabulary) -> np.ndarray:
    """Which two bytes stand side by side in some piece; texts can be cut between all others."""
    out = np.zeros((256, 256), bool)
    for spelled in vocabulary.spelling:
        for a, b in zip(spelled, spelled[1:]):
            out[a, b] = True
    return out


@dataclass
class Parts:
    """Texts as rows of parts, each an entry of a list of distinct parts.

    ``buf`` holds the distinct parts, ``start`` and ``end`` their places; ``which`` the entry of
    each part in the texts and ``first`` where the parts of each text start.
    """

    buf: np.ndarray
    start: np.ndarray
    end: np.ndarray
    which: np.ndarray
    first: np.ndarray


def cut_texts(texts: pa.Array, vocabulary: Vocabulary) -> Parts:
    """Put a space before each text that is not empty, and cut it where no piece reaches across."""
    buf, offsets = utf8(texts)
    some = np.flatnonzero(np.diff(offsets))
    buf = np.insert(buf, offsets[some], 0x20)
    begins = np.ones(len(buf), bool)
    begins[1:] = ~_joined(vocabulary)[buf[:-1], buf[1:]]
    added = np.zeros(len(offsets), np.int64)
    added[some + 1] = 1
    offsets = offsets + np.cumsum(added)
    begins[offsets[:-1][some]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(buf)) if len(start) else start
    _, one, which = np.unique(span_hashes(BYTE_CODES[buf], start, end), return_index=True, return_inverse=True)
    return Parts(buf, start[one], end[one], which, np.searchsorted(start, offsets))
