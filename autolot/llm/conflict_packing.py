"""Pack documents into training sequences that mix sources and repeat no text.

Best-fit packing under constraints: no sequence holds two documents of one
source, or two copies of one text.  Each open sequence keeps a bitmap of the
sources and one of the duplicate clusters that it holds.  A document goes to the
fullest sequence that has room for it and a bit free in both bitmaps; sequences
are kept in the order of the room left, so the search starts at the first that
is large enough and goes on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are packed together in one task; bounds its memory.
SHARD_CHARS = 16_000_000
#: Documents that are packed together in one task, about; bounds its bitmaps.
SHARD_ROWS = 32_000
#: Open sequences in a block of their order.
_BLOCK = 128

_SEQUENCE = "doc_ids array<long>, begins array<long>, lengths array<long>, n_chars long, text string"


class Block:
    """Neighbours in the order of the room left, and what they hold in common."""

    def __init__(self, rooms: list[int], names: list[int]):
        self.rooms, self.names = rooms, names
        #: How many of the sequences hold each source and each cluster.
        self.sources: Counter[int] = Counter()
        self.clusters: Counter[int] = Counter()

    def count(self, held: list[tuple[int, int]], times: int) -> None:
        for source, cluster in held:
            self.sources[source] += times
            if cluster >= 0:
                self.clusters[cluster] += times

    def closed(self, source: int, cluster: int) -> bool:
        """Whether each sequence holds the source, or each holds the cluster."""
        return self.sources[source] == len(self.names) or (cluster >= 0 and self.clusters[cluster] == len(self.names))


class OpenSequences:
    """Sequences with room left, smallest room first, and their bitmaps.

    The order is kept in blocks.  A block whose sequences all hold a document's
    source is passed over at once, so that a frequent source doesn't make each of
    its documents look at all sequences before it.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.blocks: list[Block] = []
        #: Bitmaps of each sequence's sources and clusters, and the same as pairs.
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.held: list[list[tuple[int, int]]] = []
        #: Sequences with room left, and how many of them hold each source.
        self.n_open = 0
        self.holding: Counter[int] = Counter()

    def _successor(self, length: int, source: int, cluster: int) -> tuple[int, int] | None:
        """Block and place of the tightest compatible sequence."""
        if self.holding[source] == self.n_open:
            return None
        first = bisect_left(self.blocks, length, key=lambda block: block.rooms[-1])
        for at in range(first, len(self.blocks)):
            block = self.blocks[at]
            if block.closed(source, cluster):
                continue
            for place in range(bisect_left(block.rooms, length) if at == first else 0, len(block.names)):
                name = block.names[place]
                if not (self.sources[name] >> source & 1 or (cluster >= 0 and self.clusters[name] >> cluster & 1)):
                    return at, place
        return None

    def _count(self, name: int, times: int) -> None:
        self.n_open += times
        for source, _ in self.held[name]:
            self.holding[source] += times

    def _insert(self, room: int, name: int) -> None:
        if not self.blocks:
            self.blocks.append(Block([], []))
        at = min(bisect_left(self.blocks, room, key=lambda block: block.rooms[-1] if block.rooms else room), len(self.blocks) - 1)
        block = self.blocks[at]
        place = bisect_left(block.rooms, room)
        block.rooms.insert(place, room)
        block.names.insert(place, name)
        block.count(self.held[name], 1)
        if len(block.names) > _BLOCK:
            half = len(block.names) // 2
            parts = [Block(block.rooms[:half], block.names[:half]), Block(block.rooms[half:], block.names[half:])]
            for part in parts:
                for moved in part.names:
                    part.count(self.held[moved], 1)
            self.blocks[at : at + 1] = parts

    def place(self, length: int, source: int, cluster: int) -> int:
        """Put one piece into the best sequence; opens a new one if none fits.

        ``cluster`` is -1 for a text without copies.
        """
        found = self._successor(length, source, cluster)
        if found is None:
            name, room = len(self.held), self.capacity
            self.sources.append(0)
            self.clusters.append(0)
            self.held.append([])
        else:
            at, place = found
            block = self.blocks[at]
            name, room = block.names.pop(place), block.rooms.pop(place)
            block.count(self.held[name], -1)
            self._count(name, -1)
            if not block.names:
                del self.blocks[at]
        self.sources[name] |= 1 << source
        if cluster >= 0:
            self.clusters[name] |= 1 << cluster
        self.held[name].append((source, cluster))
        if room > length:  # a full sequence is never looked at again
            self._insert(room - length, name)
            self._count(name, 1)
        return name


def assign(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece, given in the order in which they are to be placed."""
    _, source = np.unique(sources, return_inverse=True)
    _, cluster, copies = np.unique(clusters, return_inverse=True, return_counts=True)
    several = copies > 1
    cluster = np.where(several, np.cumsum(several) - 1, -1)[cluster]
    open_ones = OpenSequences(capacity)
    return np.array([open_ones.place(*piece) for piece in zip(lengths.tolist(), source.tolist(), cluster.tolist(), strict=True)], dtype=np.int64)


def _pack(shard: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    """Cut the shard's texts into pieces, place them and join the sequences' texts."""
    keys, sizes = shard["key"], shard["size"].to_numpy()
    pieces = np.maximum(1, -(-sizes // capacity)) * (sizes > 0)
    row = np.repeat(np.arange(len(sizes)), pieces)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(sizes[row] - begin, capacity)
    sources, clusters = shard["source"].to_numpy()[row], shard["cluster"].to_numpy()[row]
    numbers = keys.fill_null(-1).to_numpy()[row]
    order = np.lexsort((begin, row, clusters, numbers, -length))
    row, begin, length = row[order], begin[order], length[order]
    name = assign(length, sources[order], clusters[order], capacity)
    grouped = np.argsort(name, kind="stable")
    bounds = np.searchsorted(name[grouped], np.arange(name.max(initial=-1) + 2))
    latest: tuple[int, str] = (-1, "")

    def part(r: int, begin: int, length: int) -> str:
        nonlocal latest
        if latest[0] != r:  # the full pieces of a long text follow each other
            latest = r, shard["text"][r].as_py()
        return latest[1][begin : begin + length]

    for low in range(0, len(bounds) - 1, 256):
        held = []
        for a, b in zip(bounds[low : low + 256], bounds[low + 1 : low + 257], strict=False):
            inside = grouped[a:b]
            parts = list(zip(row[inside].tolist(), begin[inside].tolist(), length[inside].tolist(), strict=True))
            held.append({
                "doc_ids": [keys[r].as_py() for r, _, _ in parts], "begins": [s for _, s, _ in parts], "lengths": [n for _, _, n in parts],
                "n_chars": sum(n for _, _, n in parts), "text": "".join(part(*place) for place in parts)})
        yield pa.RecordBatch.from_pylist(held, pa.schema([
            ("doc_ids", pa.list_(pa.int64())), ("begins", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
            ("n_chars", pa.int64()), ("text", pa.string())]))


def same_text(text: str = "text") -> Column:
    """A number that copies of a text share, whatever their case and white space."""
    return F.xxhash64(F.lower(F.translate(text, " \t\n\r\x0b\x0c", "")))


def pack_documents(
    documents: DataFrame, capacity: int = 16_384, key: str = "doc_id", text: str = "text",
    source: str = "source", cluster: Column | None = None,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` characters.

    Two documents of one ``source``, or of one duplicate ``cluster`` (by default
    copies of a text, see ``same_text``), never share a sequence.  A document
    longer than ``capacity`` is cut into full pieces and a rest, without loss.

    Returns one row per sequence: ``doc_ids``, ``begins`` and ``lengths`` (in
    characters) say which part of which document follows which, ``n_chars`` their
    sum, and ``text`` holds the parts one after the other.  Each character of each
    row is in exactly one sequence.  Null and empty texts take no room and are in
    none; null sources count as one source; repeated rows are packed as copies.
    Other columns are ignored.

    Documents are dealt to shards by key and text, and each shard is packed by
    itself: their number grows with the corpus, so that memory and time per task don't.
    """
    size = F.coalesce(F.length(text), F.lit(0)).cast("long")
    total, count = documents.agg(F.coalesce(F.sum(size), F.lit(0)), F.count_if(size > 0)).first()
    rows = documents.select(
        F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), size.alias("size"),
        F.xxhash64(source).alias("source"), F.coalesce(same_text(text) if cluster is None else cluster, F.lit(0)).cast("long").alias("cluster"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        return _pack(pa.Table.from_batches(held).combine_chunks(), capacity) if held else iter(())

    dealt = rows.where("size > 0").repartition(max(-(-total // SHARD_CHARS), -(-count // SHARD_ROWS), 1), "key", F.xxhash64("text"))
    return dealt.mapInArrow(pack, _SEQUENCE)
