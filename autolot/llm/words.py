"""Words and word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

Splitting a text into words where all delimiters are ASCII needs no decoding:
every byte of a non-ASCII character is 0x80 or higher.  So a column of texts is
handled as one byte array, with a few numpy operations per byte and no Python
object per word.  Word hashes are 64-bit polynomial hashes that depend on the
word's letters only, not on its place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; temporary arrays take about forty times as much.
WINDOW = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(keep: str | None = None, drop: str = "") -> np.ndarray:
    """Which byte values belong to words: ``keep`` of ASCII, or all of it but ``drop``.

    Bytes of non-ASCII characters always belong to words.
    """
    table = np.ones(256, dtype=bool)
    if keep is not None:
        table[:128] = False
        table[[ord(c) for c in keep]] = True
    table[[ord(c) for c in drop]] = False
    return table


#: Words are what stands between spaces, tabs and line breaks.
BETWEEN_BLANKS = byte_class(drop=" \t\n\x0b\x0c\r")
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class(keep="0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """One 64-bit number per byte value; upper-case A-Z counts as lower-case."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    table[65:91] = table[97:123]
    return table


_VALUES = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


@dataclass
class Words:
    """All words of a text column, in order; arrays have one entry per word."""

    hashes: np.ndarray
    #: Place of each text's first word in the arrays, and the end of the last.
    bounds: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Hashes of the words of one text."""
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's start in them; a null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _cuts(member: np.ndarray, raw: np.ndarray) -> list[int]:
    """Places that cut ``raw`` into windows without cutting a word."""
    cuts, at = [0], 0
    while at < len(raw):
        end = min(at + WINDOW, len(raw))
        while end < len(raw):
            gaps = np.flatnonzero(~member[raw[at + 1 : end]])
            if len(gaps):
                end = at + 1 + int(gaps[-1])
                break
            end = min(end + WINDOW, len(raw))
        cuts.append(end)
        at = end
    return cuts


def split_words(texts: pa.Array, member: np.ndarray) -> Words:
    """Hash every word of every text, ignoring the case of A-Z.

    ``member`` says which byte values belong to words (see ``byte_class``).
    """
    raw, starts_of_texts = text_bytes(texts)
    hashes, places = [], []
    powers = inverse = np.zeros(0, dtype=np.uint64)
    cuts = _cuts(member, raw)
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = raw[low:high]
        inside = member[part]
        edges = starts_of_texts[np.searchsorted(starts_of_texts, low, "left") : np.searchsorted(starts_of_texts, high, "left")] - low
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        before = edges[edges > 0] - 1
        ends[before] = inside[before]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(powers) < len(part):
            powers, inverse = _powers(_BASE, len(part)), _powers(_BASE_INVERSE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
        places.append(first + low)
    all_places = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64),
        np.searchsorted(all_places, starts_of_texts, "left"),
    )


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; a shorter text is one run."""
    if not len(words):
        return words
    width_used = min(width, len(words))
    count = len(words) - width_used + 1
    total = np.full(count, width_used, dtype=np.uint64)
    for k in range(width_used):
        total = total * _BASE + words[k : k + count]
        total ^= total >> np.uint64(31)
    return mix(total)
