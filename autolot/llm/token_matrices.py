"""Tokenize documents and pack them into matrices of token ids.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the row with the least room that still takes it.  A segment tree over all
possible amounts of room finds that row in a few steps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.words import text_bytes

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows of one matrix, and bytes of text that are packed together.
MATRIX_ROWS = 64
PACKED_BYTES = 16_000_000

_MATRIX = (
    "n_rows int, ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, doc_begins array<long>"
)


class RoomTree:
    """Rows by the room they have left, in a segment tree over 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing more on this side
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Row of each piece; no row's pieces are longer than ``capacity`` together."""
    rows, tree, used = np.zeros(len(lengths), dtype=np.int64), RoomTree(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        rows[piece] = found[1]
        tree.add(found[0] - length, found[1])
    return rows


def _safe_cuts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Spaces before which a text can be cut without changing its tokens.

    These are single spaces between two characters that are surely no white
    space: printable ASCII, or letters of two bytes from U+00C0 on.
    """
    inner = np.zeros(len(raw), dtype=bool)
    if len(raw) > 2:
        printable = (raw > 0x20) & (raw < 0x7F)
        leads = (raw >= 0xC3) & (raw <= 0xDF)
        before = printable[:-2].copy()
        before[1:] |= leads[:-3]
        inner[1:-1] = (raw[1:-1] == 0x20) & before & (printable | leads)[2:]
        edges = starts[(starts > 0) & (starts < len(raw))]
        inner[edges] = False
        inner[edges - 1] = False
    return inner


class Vocabulary:
    """Token ids of whole columns, each distinct part of a text encoded once."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The column's ids in a row, and the place of each text's first."""
        raw, starts = text_bytes(texts)
        cut = _safe_cuts(raw, starts)
        filled = starts[:-1][np.diff(starts) > 0]
        cut[filled] = True
        offsets = np.append(np.flatnonzero(cut), len(raw)).astype(np.int64)
        if len(offsets) == 1:
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw))])
        coded = parts.dictionary_encode()
        ids = [self.encoding.encode_ordinary(part) for part in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for part in ids for i in part), np.int32, int(sizes.sum()))
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - lengths)
        out = flat[np.repeat(shift, lengths) + np.arange(int(ends[-1]))]
        return out, np.concatenate([[0], ends])[np.searchsorted(offsets[:-1], starts, "left")]


def _matrices(keys: pa.Array, texts: pa.Array, vocabulary: Vocabulary, width: int, end_token: int) -> Iterator[pa.RecordBatch]:
    ids, first = vocabulary.encode(texts)
    # Every text that has tokens ends with the end token.
    filled = np.diff(first) > 0
    ids = np.insert(ids, first[1:][filled], end_token)
    first = first + np.concatenate([[0], np.cumsum(filled)])
    sizes = np.diff(first)
    pieces = -(-sizes // width)
    document = np.repeat(np.arange(len(sizes)), pieces)
    begin = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    length = np.minimum(sizes[document] - begin, width)
    row = best_fit_decreasing(length, width)
    order = np.argsort(row, kind="stable")
    for low in range(0, int(row.max(initial=-1)) + 1, MATRIX_ROWS):
        inside = order[np.searchsorted(row[order], low) : np.searchsorted(row[order], low + MATRIX_ROWS)]
        n_rows = int(row[inside[-1]]) - low + 1
        matrix, positions = np.full((n_rows, width), end_token, dtype="<i4"), np.zeros((n_rows, width), dtype="<i4")
        ends, names, begins, at, now = [0], [], [], 0, 0

        def pad(now: int, at: int, width: int = width, positions: np.ndarray = positions, low: int = low, ends: list[int] = ends, names: list = names, begins: list = begins) -> None:
            """Close a row; what is left of it is a segment of no document."""
            if at < width:
                positions[now, at:] = np.arange(width - at)
                ends.append((now + 1) * width)
                names.append(None)
                begins.append(None)

        for piece in inside.tolist():
            if row[piece] - low != now:
                pad(now, at)
                now, at = now + 1, 0
            n, start = int(length[piece]), int(first[document[piece]] + begin[piece])
            matrix[now, at : at + n] = ids[start : start + n]
            positions[now, at : at + n] = np.arange(n)
            at += n
            ends.append(now * width + at)
            names.append(keys[int(document[piece])].as_py())
            begins.append(int(begin[piece]))
        pad(now, at)
        yield pa.record_batch({
            "n_rows": pa.array([n_rows], pa.int32()), "ids": [matrix.tobytes()], "cumulative_lengths": pa.array([ends], pa.list_(pa.int32())),
            "positions": [positions.tobytes()], "doc_ids": pa.array([names], pa.list_(pa.int64())), "doc_begins": pa.array([begins], pa.list_(pa.int64()))})


def pack_token_matrices(
    documents: DataFrame, ranks_file: str, width: int = 2048, end_token: int = 50_256, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every whole text and pack the ids into matrices of ``width`` columns.

    ``ranks_file`` is a byte-level vocabulary with one base64 token and its rank a
    line.  ``end_token`` follows each text and fills what is left of a row.  A text
    with more tokens than ``width`` is cut into full rows and a rest, without loss.

    Returns one row per matrix of up to 64 rows: ``ids`` and ``positions`` are
    little-endian 32-bit integers, row by row; positions start again at 0 with each
    segment.  ``cumulative_lengths`` has 0 and then the end of each segment, counted
    over the whole matrix; ``doc_ids`` and ``doc_begins`` say which document a
    segment belongs to and with which of its tokens it begins (null for filling).
    Null and empty texts have no segments; repeated rows are each packed; other
    columns are ignored.

    Texts are packed where they are read, some megabytes at a time, without a shuffle.
    """
    ranks = Path(ranks_file).read_bytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks)
        for batch in batches:
            _, starts = text_bytes(batch.column(1))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(starts, starts[low] + PACKED_BYTES, "right")) - 1)
                part = batch.slice(low, high - low)
                yield from _matrices(part.column(0), part.column(1), vocabulary, width, end_token)
                low = high

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(pack, _MATRIX)
