"""An FM-index over word ids: find every occurrence of many phrases at once.

The index holds the Burrows-Wheeler transform of a text of word ids in a wavelet
tree.  A phrase is searched from its last word to its first, all phrases side by
side in numpy arrays.  Suffix positions are kept for every eighth word only; the
others are found by walking the transform back to a kept one.
"""

from __future__ import annotations

import numpy as np

#: Every so many words, the position of the suffix is kept.
SAMPLED = 8


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the text's suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, width = len(text), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - width] = rank[width:] + 1 if width < n else 0
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Counts how often a symbol occurs before a place, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(len(symbols) - int(bits.sum()))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before the place beside it."""
        begin, end = np.zeros_like(places), places
        for step, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = ((symbols >> (self.levels - 1 - step)) & 1).astype(bool)
            begin = np.where(bit, zeros + ones[begin], begin - ones[begin])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - begin


class PhraseIndex:
    """FM-index of one text of word ids from 1 on."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = _suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = order % SAMPLED == 0
        self.kept, self.positions = kept, order[kept]
        self.place_of_kept = np.cumsum(kept) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each phrase (one a row) among the sorted suffixes."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        known = (phrases < len(self.before) - 1).all(axis=1)
        phrases = np.where(known[:, None], phrases, 0)
        for word in phrases.T[::-1]:
            low = self.before[word] + self.tree.rank(word, low)
            high = self.before[word] + self.tree.rank(word, high)
        return low, np.where(known, np.maximum(high, low), low)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the text of sorted suffixes."""
        places, steps = places.copy(), np.zeros(len(places), dtype=np.int64)
        while (away := np.flatnonzero(~self.kept[places])).size:
            word = self.last[places[away]]
            places[away] = self.before[word] + self.tree.rank(word, places[away])
            steps[away] += 1
        return self.positions[self.place_of_kept[places]] + steps
