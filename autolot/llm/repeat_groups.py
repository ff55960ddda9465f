"""Maximal repeats of byte strings, from an enhanced suffix array.

Suffixes are sorted, and neighbours compared for the length of their common
prefix.  Suffixes that share a prefix are neighbours, so each repeated string is an
interval of the array, and longer strings are intervals within it.  One scan with a
stack finds all of them.  If all occurrences follow the same byte, the repeat is only
a part of a longer one and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Symbols in a machine word: bytes as 1 to 256, and 0 for the end of a string.
_WORD, _BITS = 7, 9


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places further on, 0 behind the end."""
    moved = np.zeros_like(values)
    moved[: max(len(values) - by, 0)] = values[by:]
    return moved


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of integer keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Integer keys that sort like the tuples of ``parts``."""
    keys, bits = parts[0], 0
    for part in parts[1:]:
        width = int(part.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + width > 63:
            keys = _ranks(keys)
        keys = (keys << width) | part
    return keys


class SuffixArray:
    """Sorted suffixes of several strings, with the common prefixes of neighbours.

    Only suffixes of at least ``least`` bytes are in it.
    """

    def __init__(self, strings: list[bytes], least: int):
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        ends = np.cumsum(lengths + 1) - 1
        self.symbols = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + 1
        self.symbols[ends] = 0
        self.string = np.repeat(np.arange(len(strings)), lengths + 1)
        self.begin = ends - lengths
        left = ends[self.string] - np.arange(len(self.symbols))
        places = np.flatnonzero(left >= least)

        words = sum(_shifted(self.symbols, k) << (_BITS * (_WORD - 1 - k)) for k in range(_WORD))
        # Ranks of every suffix by its first 7, 21 and 63 symbols.
        size, levels = _WORD, [(_WORD, _ranks(words))]
        for _ in range(2):
            ranks = levels[-1][1]
            levels.append((3 * size, _ranks(_joined([ranks, _shifted(ranks, size), _shifted(ranks, 2 * size)]))))
            size *= 3
        ranks, longest = levels[-1][1], int(lengths.max(initial=0))
        order = np.argsort(_joined([_shifted(ranks, k)[places] for k in range(0, longest + 1, size)]), kind="stable")
        self.places = places[order]
        self.common = self._common(levels, left)
        self.common[self.common < least] = 0

    def _common(self, levels: list[tuple[int, np.ndarray]], left: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each suffix with the next one; 0 for the last."""
        a, b = self.places[:-1], self.places[1:]
        most = np.minimum(left[a], left[b])
        common = np.zeros(len(a), dtype=np.int64)
        for size, ranks in [*reversed(levels), (1, self.symbols)]:
            rest = np.arange(len(a))
            while len(rest):
                rest = rest[common[rest] < most[rest]]
                at = common[rest]
                rest = rest[ranks[a[rest] + at] == ranks[b[rest] + at]]
                common[rest] += size
        return np.append(np.minimum(common, most), 0)

    def groups(self) -> Iterator[tuple[int, int, int]]:
        """All maximal repeats: first and last of their suffixes in the array, and length.

        What comes before the begin of a string is not known, so it counts as different.
        """
        before = self.symbols[self.places - 1]
        before[self.places == self.begin[self.string[self.places]]] = -1
        shared = self.common > 0
        shared[1:] |= shared[:-1].copy()
        members = np.flatnonzero(shared)
        stack: list[list[int]] = []
        for at, common, left in zip(members.tolist(), self.common[members].tolist(), before[members].tolist(), strict=True):
            first = at
            while stack and stack[-1][0] > common:
                length, first, other = stack.pop()
                left = left if left == other else -1
                if left < 0:
                    yield first, at, length
            if common:
                if stack and stack[-1][0] == common:
                    stack[-1][2] = left if left == stack[-1][2] else -1
                else:
                    stack.append([common, first, left])


def repeated_spans(strings: list[bytes], least: int) -> list[tuple[list[int], list[int]]]:
    """Begins and ends of what each string shares with another place, at least ``least`` bytes long."""
    array = SuffixArray(strings, least)
    reach = np.zeros(len(array.places), dtype=np.int64)
    for first, last, length in array.groups():
        np.maximum(reach[first : last + 1], length, out=reach[first : last + 1])
    found = reach > 0
    places, reach = array.places[found], reach[found]
    depth = np.zeros(len(array.symbols) + 1, dtype=np.int64)
    np.add.at(depth, places, 1)
    np.add.at(depth, places + reach, -1)
    covered = np.diff((np.cumsum(depth) > 0).astype(np.int8), prepend=0)
    begins, ends = np.flatnonzero(covered > 0), np.flatnonzero(covered < 0)
    cuts = np.searchsorted(begins, np.append(array.begin, len(array.symbols)))
    return [((begins[i:j] - at).tolist(), (ends[i:j] - at).tolist()) for i, j, at in zip(cuts, cuts[1:], array.begin.tolist(), strict=False)]
