"""Remove passages that stand in more than one place, within or across documents.

Every string of ``least`` bytes has an anchor: of its 32-byte pieces, the one with
the smallest hash.  Equal strings have equal anchors, wherever they stand.  So a
document is read as segments, each all strings in a row that have the same anchor, and
segments are compared with those of the same anchor only.  Anchors that occur once
are dropped first.  Of equal segments one is compared; it stands for all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.repeat_groups import repeated_spans
from autolot.llm.storage import materialize
from autolot.llm.streams import arrow_batches
from autolot.llm.words import mix, text_bytes

PIECE = 32
#: Bytes of text that are hashed, and that are put into one suffix array, at once.
HASHED_BYTES = 1 << 20
ARRAY_BYTES = 1 << 20
#: Strings of one segment; longer rows of them, as in "-----", are cut.
SEGMENT_STRINGS = 256

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(HASHED_BYTES * 2, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(HASHED_BYTES * 2, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[: len(values) - width + 1], so_far[width - 1 : len(values)])


def find_segments(texts: pa.Array, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of whole texts: row, first byte, bytes, hashes of anchor and segment, and whether it has its anchor twice."""
    width = least - PIECE + 1
    raw, starts = text_bytes(texts)
    for low in range(0, max(len(raw) - least + 1, 0), HASHED_BYTES):
        part = raw[low : low + HASHED_BYTES + least - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        pieces = mix((sums[PIECE:] - sums[:-PIECE]) * _INVERSES[: len(part) - PIECE + 1])
        anchors = _lowest(pieces, width)
        begins = np.arange(len(anchors))
        row = np.searchsorted(starts, begins + low, "right") - 1
        inside = begins + low + least <= starts[row + 1]
        first = np.ones(len(anchors), dtype=bool)
        first[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        run = np.flatnonzero(first)
        first |= (begins - run[np.cumsum(first) - 1]) % SEGMENT_STRINGS == 0
        first[1:] |= inside[1:] != inside[:-1]
        begin = np.flatnonzero(first)
        end = np.append(begin[1:], len(anchors)) + least - 1
        begin, end = begin[inside[begin]], end[inside[begin]]
        whole = mix((sums[end] - sums[begin]) * _INVERSES[begin] + (end - begin).astype(np.uint64))
        anchor, inner = anchors[begin, None], np.arange(width)
        foremost = begin + (pieces[begin[:, None] + inner] == anchor).argmax(axis=1)
        hindmost = end - PIECE - (pieces[end[:, None] - PIECE - inner] == anchor).argmax(axis=1)
        yield row[begin], begin + low - starts[row[begin]], end - begin, anchors[begin], whole, hindmost > foremost


def _segments(documents: DataFrame, least: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, begin, size, anchor, whole, twice in find_segments(batch.column(2), least):
                yield pa.record_batch({
                    "id": batch.column(0).take(row), "hash": batch.column(1).take(row), "begin": begin, "size": size.astype(np.int32),
                    "anchor": anchor.view(np.int64), "segment": whole.view(np.int64), "twice": twice})

    return documents.mapInArrow(rows, "id long, hash long, begin long, size int, anchor long, segment long, twice boolean")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the segments that are asked for, each once."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                raw = text.encode()
                yield from ((s["anchor"], s["segment"], s["n"], raw[s["begin"] : s["begin"] + s["size"]]) for s in wanted)

    return arrow_batches(rows(), {"anchor": "long", "segment": "long", "n": "long", "text": "binary"})


_SPANS = {"anchor": "long", "segment": "long", "begins": "array<long>", "ends": "array<long>"}


def _compare(least: int):
    """What segments with the same anchor share; they come as neighbours."""
    def spans(group: list[tuple]) -> Iterator[tuple]:
        found = repeated_spans([text for *_, text in group], least)
        for (anchor, segment, n, text), (begins, ends) in zip(group, found, strict=True):
            if n > 1:  # the segment itself is a repeat, of all that it stands for
                begins, ends = [0], [len(text)]
            if begins:
                yield anchor, segment, begins, ends

    def groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
        held, size = [], 0
        for _, same in groupby(rows, itemgetter(0)):
            same = list(same)
            held += same
            size += sum(len(text) for *_, text in same)
            if size >= ARRAY_BYTES:
                yield held
                held, size = [], 0
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        return arrow_batches(chain.from_iterable(map(spans, groups(rows))), _SPANS)

    return run


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for key, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, merged = (text or "").encode(), _merged(spans or [])
                bounds = [0, *chain.from_iterable(merged), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                yield key, len(raw), kept, [a for a, _ in merged], [b for _, b in merged]

    return arrow_batches(rows(), _KEPT)


_KEPT = {"doc_id": "long", "n_bytes": "long", "kept": "binary", "begins": "array<long>", "ends": "array<long>"}


def remove_repeated_text(documents: DataFrame, least: int = 200) -> DataFrame:
    """Remove each byte of a string of ``least`` bytes that starts anywhere else too.

    Takes ``doc_id`` and ``text``; strings are compared as they are in the input, all
    copies of one go, and none reaches over two documents.  Returns per row
    ``doc_id``, ``n_bytes`` of the text in UTF-8, the bytes ``kept`` (which may begin or
    end within a character), and the ``begins`` and ``ends`` of the removed ones.

    A null text counts as empty.  Null and repeated ids are allowed; a repeated row is
    a repeated text.  Other columns are ignored.
    """
    if least < 2 * PIECE:
        raise ValueError(f"strings must have at least {2 * PIECE} bytes")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.col("text").cast("string").alias("text"))
    segments = _segments(texts, least)
    frequent = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 OR twice")
    segments = materialize(segments.drop("twice").join(frequent, "anchor", "left_semi"), "repeated_segments")

    place = F.struct("id", "hash", "begin", "size")
    distinct = segments.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    wanted = distinct.groupBy(F.col("place.id").alias("at_id"), F.col("place.hash").alias("at_hash")).agg(
        F.collect_list(F.struct("anchor", "segment", "n", "place.begin", "place.size")).alias("wanted"))
    here = F.col("id").eqNullSafe(F.col("at_id")) & (F.col("hash") == F.col("at_hash"))
    found = texts.join(wanted, here).select("text", "wanted").mapInArrow(_cut_out, "anchor long, segment long, n long, text binary")
    spans = found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(least), ", ".join(f"{n} {t}" for n, t in _SPANS.items()))
    span = F.transform(F.arrays_zip("begins", "ends"), lambda s: F.struct((s["begins"] + F.col("begin")).alias("begin"), (s["ends"] + F.col("begin")).alias("end")))
    removed = segments.join(spans, ["anchor", "segment"]).select("id", "hash", F.explode(span).alias("span")).groupBy(
        F.col("id").alias("at_id"), F.col("hash").alias("at_hash")).agg(F.collect_set("span").alias("spans"))
    return texts.join(removed, here, "left").select("id", "text", "spans").mapInArrow(_remove, ", ".join(f"{n} {t}" for n, t in _KEPT.items()))
