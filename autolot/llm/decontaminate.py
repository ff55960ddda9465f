"""Find passages of benchmark items in training documents.

Each batch of documents is one shard with an FM-index of its own, in which all
passages of the benchmark are searched at once (see ``phrase_index``).  Words
that no benchmark item holds can't be part of an occurrence: they only break the
text, and stretches between breaks that are shorter than any passage aren't
indexed.  So the index is small, and finds what an index of the whole shard finds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.phrase_index import PhraseIndex
from autolot.llm.words import ALPHANUMERIC, split_words

#: Characters of benchmark text that are sent to the tasks at once; a larger
#: benchmark is searched in several such blocks, one after the other.
BLOCK_CHARS = 20_000_000

_FOUND = "key long, text string, n_words long, spans array<struct<begin:int,end:int>>, items array<string>"


class Passages:
    """The word windows of some benchmark items, as ids of a small vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        names = [name for name, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary = np.unique(words.hashes)
        ids = np.searchsorted(self.vocabulary, words.hashes) + 1
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for row, name in enumerate(names):
            own = ids[words.bounds[row] : words.bounds[row + 1]].tolist()
            for at in range(max(1, len(own) - window + 1) if own else 0):
                owners[tuple(own[at : at + window])].add(name)
        self.by_length: dict[int, tuple[np.ndarray, list[list[str]]]] = {}
        for length in sorted({len(p) for p in owners}):
            phrases = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(phrases, dtype=np.int64), [sorted(owners[p]) for p in phrases]

    def occurrences(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[str]]]:
        """Word places in a shard where a passage starts, its length and its items."""
        if not len(hashes) or not self.by_length:
            return
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        if not len(known):
            return
        # Stretches of known words within one document, each followed by a break.
        document = np.searchsorted(bounds, known, "right")
        first = np.flatnonzero(np.concatenate([[True], (np.diff(known) > 1) | (np.diff(document) > 0)]))
        lengths = np.diff(np.append(first, len(known)))
        known = known[np.repeat(lengths >= min(self.by_length), lengths)]
        lengths = lengths[lengths >= min(self.by_length)]
        if not len(known):
            return
        ends = np.cumsum(lengths)
        text = np.insert(at[known] + 1, ends, len(self.vocabulary) + 1)
        places = np.insert(known, ends, -1)
        index = PhraseIndex(text)
        for length, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            for i in np.flatnonzero(high > low):
                yield places[index.locate(np.arange(low[i], high[i]))], length, owners[i]


def _search(passages: Passages, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add one block's occurrences to those that earlier blocks found."""
    words = split_words(batch.column("text"), ALPHANUMERIC)
    n = len(words.hashes)
    change = np.zeros(n + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for row, (spans, names) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)):
        for span in spans or ():
            change[words.bounds[row] + span["begin"]] += 1
            change[words.bounds[row] + span["end"]] -= 1
        if names:
            items[row].update(names)
    for starts, length, names in passages.occurrences(words.hashes, words.bounds):
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        for row in np.unique(np.searchsorted(words.bounds, starts, "right") - 1).tolist():
            items[row].update(names)
    hit = np.cumsum(change)[:n] > 0
    begins = hit.copy()
    begins[1:] &= ~hit[:-1]
    edges = words.bounds[(words.bounds > 0) & (words.bounds < n)]
    begins[edges] = hit[edges]
    ends = hit.copy()
    ends[:-1] &= ~hit[1:]
    ends[edges - 1] = hit[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(words.bounds, begin, "right") - 1
    offset = words.bounds[row]
    spans = pa.StructArray.from_arrays(
        [pa.array((begin - offset).astype(np.int32)), pa.array((end - offset).astype(np.int32))], ["begin", "end"])
    first = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
    return pa.record_batch({
        "key": batch.column("key"), "text": batch.column("text"), "n_words": np.diff(words.bounds).astype(np.int64),
        "spans": pa.ListArray.from_arrays(pa.array(first), spans),
        "items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
    })


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, so many at a time that they fit in every task."""
    block, held = [], 0
    for name, content in benchmark.select(F.col(item).cast("string"), text).where(f"`{text}` is not null").toLocalIterator():
        if block and held + len(content) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((str(name), content))
        held += len(content)
    yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 13,
) -> DataFrame:
    """Find runs of ``window`` words that documents share with benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case of
    A-Z doesn't count.  An item with fewer words than ``window`` is searched as a
    whole; one without words never occurs.  Returns, for each row of ``documents``:
    its ``key``, ``n_words``, ``spans`` (the merged stretches of its words that
    occurrences cover: first word and the one after the last, from 0) and
    ``items`` (ids of the items found, as text, sorted).  A null or empty text has
    no words and no spans.  Repeated rows are each returned, other columns ignored.
    """
    found = documents.select(
        F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<begin:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in _blocks(benchmark, item, item_text):
        passages = Passages(block, window)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            return (_search(passages, batch) for batch in batches)

        found = found.mapInArrow(search, _FOUND)
    return found.select(F.col("key").alias(key), "n_words", "spans", "items")


def contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 5, **names) -> DataFrame:
    """Judge each document by the share of its words that benchmark passages cover.

    Adds to ``find_passages`` the number of covered words, ``n_hit``, and
    ``contaminated``: true where they are at least ``percent`` percent of all words.
    """
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    found = find_passages(documents, benchmark, **names).withColumn("n_hit", covered)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))
