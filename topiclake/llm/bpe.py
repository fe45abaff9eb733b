"""Byte-pair encoding with a tokenizer file, one distinct word at a time.

White space always ends a word here, so a text's ids are those of its words one after another.
Most words repeat, and each distinct one is encoded once. A long run without white space is cut
into blocks that are encoded side by side. Neighbours are then joined in a tree: the ids next to
each join are encoded again as one piece, over a growing window, until its first and last id are
those that were there before. Merges depend only on the neighbouring ids, so what lies outside
such a window stays as it was, and the result equals the encoding of the whole run.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from topiclake.llm.textbatch import lists, slices, split_words, word_hashes

BLOCK = 2048
KEPT_WORDS = 1 << 20
THREADS = 4


def load_tokenizer(path: str) -> str:
    """The tokenizer file's content, ready to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; long runs bring their own threads
    found = Tokenizer.from_str(model)
    found.no_truncation()
    found.no_padding()
    if found.encode("a \n b", add_special_tokens=False).ids != [
            i for word in "ab" for i in found.encode(word, add_special_tokens=False).ids]:
        raise ValueError("this tokenizer gives white space ids of its own")
    return found


def _shares(parts: list[str]) -> list[list[str]]:
    size = -(-len(parts) // THREADS)
    return [parts[i:i + size] for i in range(0, len(parts), size)]


class Runs:
    """Encodes long runs without white space; ``block`` characters are encoded at once."""

    def __init__(self, model: str, block: int = BLOCK):
        self.whole, self.block = _tokenizer(model), block
        parts = json.loads(model)
        suffix = parts["model"].get("end_of_word_suffix") or ""
        self.added = [a["content"] for a in parts["added_tokens"]]
        parts |= {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "post_processor": None}
        self.last = Tokenizer.from_str(json.dumps(parts))
        parts["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(parts))
        spelled = parts["model"]["vocab"]
        self.size = [0] * (max(spelled.values()) + 1)
        for name, i in spelled.items():
            self.size[i] = len(name) - len(suffix) * (bool(suffix) and name.endswith(suffix) and name != suffix)

    def encode(self, run: str) -> list[int]:
        """The ids of a run, as if the tokenizer had encoded it at once."""
        ids: list[int] = []
        marks = "|".join(map(re.escape, self.added))
        for part in re.split(f"({marks})", run) if marks else [run]:
            if part in self.added:
                ids.append(self.whole.token_to_id(part))
            elif part:
                text = self.whole.normalizer.normalize_str(part) if self.whole.normalizer else part
                for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(text):
                    ids += self.join(word)
        return ids

    def _encode(self, word: str, spans: list[tuple[int, int]]) -> list[list[int]]:
        """Ids of parts of ``word``, encoded side by side; only the part at its end ends a word."""
        parts = [word[a:b] for a, b in spans if b < len(word)]
        if len(parts) < 8 * THREADS:
            found = self.inner.encode_batch_fast(parts)
        else:
            with ThreadPoolExecutor(THREADS) as pool:
                found = [e for some in pool.map(self.inner.encode_batch_fast, _shares(parts)) for e in some]
        inner = iter(found)
        return [next(inner).ids if b < len(word) else self.last.encode(word[a:]).ids for a, b in spans]

    def join(self, word: str) -> list[int]:
        """The ids of one word of any length, from blocks joined two by two."""
        starts = list(range(0, len(word), self.block))
        ids = self._encode(word, list(zip(starts, [*starts[1:], len(word)])))
        while len(ids) > 1:
            done: list[list[int] | None] = [None] * (len(ids) // 2)
            near = 4
            while open_ := [i for i, x in enumerate(done) if x is None]:
                spans = [(starts[2 * i + 1] - sum(self.size[t] for t in ids[2 * i][-near:]),
                          starts[2 * i + 1] + sum(self.size[t] for t in ids[2 * i + 1][:near])) for i in open_]
                for i, window in zip(open_, self._encode(word, spans)):
                    left, right = ids[2 * i], ids[2 * i + 1]
                    if ((near >= len(left) or window[0] == left[-near])
                            and (near >= len(right) or window[-1] == right[near - 1])):
                        done[i] = left[:-near] + window + right[near:]
                near *= 2
            ids, starts = done + ids[2 * len(done):], starts[::2]
        return ids[0] if ids else []


@lru_cache(maxsize=2)
def _runs(model: str, block: int) -> Runs:
    return Runs(model, block)


class Words:
    """Ids of the distinct words met so far, up to ``KEPT_WORDS`` of them from earlier slices."""

    def __init__(self, model: str, block: int = BLOCK):
        self.whole, self.model, self.block = _tokenizer(model), model, block
        self.forget()

    def forget(self) -> None:
        self.hashes, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        short = iter(self.whole.encode_batch_fast([w for w in words if len(w) <= self.block], add_special_tokens=False))
        found = [next(short).ids if len(w) <= self.block else _runs(self.model, self.block).encode(w) for w in words]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum()))
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both)
        entry = np.concatenate([self.entry, len(self.first) - 1 + np.arange(len(words))])
        self.hashes, self.entry = both[order], entry[order]
        self.ids = np.concatenate([self.ids, flat])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(size)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of ids of every text."""
        words = split_words(texts)
        which, hashes = pd.factorize(word_hashes(words))
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            one = np.zeros(len(hashes), np.int64)
            one[which[::-1]] = np.arange(len(which))[::-1]
            raw = words.buf.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(words.start[one[new]].tolist(),
                                                                       words.end[one[new]].tolist())])
        entry = self.entry[np.searchsorted(self.hashes, hashes)][which]
        start, size = self.first[entry], self.first[entry + 1] - self.first[entry]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
        return lists(self.ids[at], np.diff(ends[words.first]), pa.int32())


def _fields(rows: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)


def encode_texts(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """(key, ids) of every whole text, as the tokenizer encodes it without adding special tokens.

    Null and empty texts have no ids. Rows are judged one by one, so repeated keys and rows stay.
    Extra columns are ignored. Memory follows slices of 1 MB of text, or the longest text.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(sent.value, block)
        for part in slices(batches, text, 1 << 20):
            yield pa.RecordBatch.from_arrays([part.column(key), words.encode(part.column(text))], [key, "ids"])

    return documents.select(key, text).mapInArrow(run, f"{_fields(documents, [key])}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace the column ``ids`` by the text that the tokenizer decodes it to; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)
    others = [c for c in encoded.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _tokenizer(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                flat = part.column(ids).flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(part.column(ids).value_lengths().fill_null(0).to_numpy())]).tolist()
                texts = [whole.decode(flat[a:b].tolist(), skip_special_tokens=False) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(texts, pa.string())],
                                                 [*others, text])

    schema = ", ".join(filter(None, [_fields(encoded, others), f"`{text}` string"]))
    return encoded.select(*others, ids).mapInArrow(run, schema)
