"""Token counts under a unigram model, computed once for every shared beginning of words.

The distinct parts of many texts form a trie. The best way to split a beginning depends on that
beginning alone, so one score per node serves all parts that start alike; where a part ends, its
node holds the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topiclake.llm.pieces import Parts, Vocabulary, cut_texts, trie
from topiclake.llm.textbatch import slices


def part_counts(parts: Parts, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each distinct part on its likeliest path (equally likely paths: the fewest)."""
    pieces = trie(vocabulary, backward=True)
    size = parts.end - parts.start
    nodes = int(size.sum()) + 1
    parent, byte = np.zeros(nodes, np.int64), np.zeros(nodes, np.uint8)
    best, count = np.full(nodes, -np.inf), np.zeros(nodes, np.int32)
    best[0], used = 0.0, 1
    at, open_, depth = np.zeros(len(size), np.int64), np.flatnonzero(size > 0), 0
    while len(open_):
        key = at[open_] << 8 | parts.buf[parts.start[open_] + depth]
        key, which = np.unique(key, return_inverse=True)
        new = np.arange(used, used + len(key))
        used += len(key)
        parent[new], byte[new] = key >> 8, key & 255
        at[open_] = new[which]
        node, back, state = new, new, np.zeros(len(new), np.int64)
        while len(node):
            state = pieces.step[state, byte[back]]
            back = parent[back]
            ends = pieces.piece[state] >= 0
            score, tokens = best[back] + pieces.score[state], count[back] + 1
            better = ends & ((score > best[node]) | ((score == best[node]) & (tokens < count[node])))
            best[node[better]], count[node[better]] = score[better], tokens[better]
            alive = (state > 0) & (back > 0)
            node, back, state = node[alive], back[alive], state[alive]
        depth += 1
        open_ = open_[size[open_] > depth]
    return count[at]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) of every text; null and empty texts have no tokens. Extra columns are ignored."""
    model = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 8 << 20):
            parts = cut_texts(part.column(text), model.value)
            total = np.concatenate([[0], np.cumsum(part_counts(parts, model.value)[parts.which], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(np.diff(total[parts.first]))], [key, "n_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens bigint")
