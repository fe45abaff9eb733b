"""A full-text index over sequences of words: suffix order, wavelet matrix, backward search."""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class WaveletMatrix:
    """Counts of any symbol before any place, from one packed bit per symbol bit.

    Each level keeps its bits in 64-bit words and the number of ones before each word.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.bits = [], bits
        now = symbols
        for b in range(bits - 1, -1, -1):
            ones = (now >> b) & 1
            packed = np.packbits(np.pad(ones.astype(np.uint8), (0, -len(ones) % WORD_BITS + WORD_BITS)),
                                 bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((b, packed, before, len(ones) - int(ones.sum())))
            now = np.concatenate([now[ones == 0], now[ones == 1]])
        self.first = self._descend(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for b, packed, before, zeros in self.levels:
            word = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            place = np.where((symbol >> b) & 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``place``."""
        return self._descend(symbol, place) - self.first[symbol]


class WordIndex:
    """Finds runs of up to ``longest`` symbols in a text of symbols (0 separates passages)."""

    def __init__(self, text: np.ndarray, longest: int = 16):
        n = len(text)
        rank, step = text.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            after[:max(n - step, 0)] = rank[step:] + 1
            key = rank * (n + int(text.max(initial=0)) + 2) + after
            self.order = np.argsort(key, kind="stable")
            ranked = key[self.order]
            rank = np.empty(n, np.int64)
            rank[self.order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])]) if n else 0
            step *= 2
            if step >= longest:
                break
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        bits = max(1, int(text.max(initial=0)).bit_length())
        self.matrix = WaveletMatrix(text[self.order - 1], bits)
        self.text = text

    def runs(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place, the range of suffixes that begin with the ``length`` symbols there.

        The search goes backward from the last symbol. Where only one suffix is left, it is the
        run itself, and the search for it ends early with a range of one.
        """
        last = self.text[at + length - 1]
        low, high = self.starts[last], self.starts[last + 1]
        open_ = np.flatnonzero(high - low > 1)
        for back in range(length - 2, -1, -1):
            if not len(open_):
                break
            symbol = self.text[at[open_] + back]
            low[open_] = self.starts[symbol] + self.matrix.count(symbol, low[open_])
            high[open_] = self.starts[symbol] + self.matrix.count(symbol, high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high


def range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of values[low:high] for each non-empty range."""
    out = np.empty(len(low), values.dtype)
    size = high - low
    width, now = 1, values
    while len(low) and width <= int(size.max()):
        here = np.flatnonzero((size >= width) & (size < 2 * width))
        out[here] = np.minimum(now[low[here]], now[high[here] - width])
        if 2 * width <= len(values):
            now = np.minimum(now[:-width], now[width:])
        width *= 2
    return out
