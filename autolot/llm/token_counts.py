"""Count the tokens of texts without tokenizing them whole.

A sentencepiece model whose pieces never run over a space gives a text as many
tokens as its space-separated parts together.  So the parts of a batch are
counted once per distinct part, and each text sums the counts of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.words import text_bytes

#: How sentencepiece writes a space: one character of three bytes.
_SPACE_MARK = "▁"
#: Distinct parts that are tokenized in one call.
_AT_ONCE = 50_000


def splits_at_spaces(model: bytes) -> bool:
    """Whether the model's tokens of a text are those of its space-separated parts."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    rules = spec.normalizer_spec
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    return plain and not rules.precompiled_charsmap and not any(
        re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece.piece) for piece in spec.pieces)


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each run of spaces, leaving out the run's first space.

    The model puts a space before every text it is given, which stands for the
    one left out.  Returns the parts and the place of each text's first part.
    """
    raw, starts = text_bytes(texts)
    cut = raw == 0x20
    cut[1:] &= raw[:-1] != 0x20
    for place, byte in enumerate(_SPACE_MARK.encode()):
        mark = raw[place : len(raw) - 2 + place] == byte
        marks = mark if place == 0 else marks & mark
    after = np.flatnonzero(marks) + 3 if len(raw) > 2 else np.zeros(0, np.int64)
    cut[after[after < len(raw)]] = False
    filled = np.diff(starts) > 0
    begins = starts[:-1][filled]
    cut[begins] = False
    cut[starts[1:][filled] - 1] = False  # a last space has no part to stand before
    kept = raw[~cut]
    removed = np.concatenate([[0], np.cumsum(cut)])
    places = np.flatnonzero(cut)
    offsets = np.sort(np.concatenate([places - removed[places], begins - removed[begins], [len(kept)]]), kind="stable")
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept)])
    # Parts before each text: its own begin plus the cuts and begins before it.
    first = removed[starts] + np.searchsorted(begins, starts, "left")
    return parts, first


def count_tokens(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens that a sentencepiece model gives each whole text.

    No begin, end or other special tokens are added, and their names inside a text
    count as ordinary text.  Returns ``key``'s column, ``n_bytes`` (UTF-8) and
    ``n_tokens`` for every row; a null or empty text has none of either.
    Repeated rows are each counted, other columns ignored.  The model is read
    where this is called and sent to the tasks (about 0.5 MB).
    """
    model = Path(model_file).read_bytes()
    by_part = splits_at_spaces(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = batch.column(1)
            parts, first = _parts(texts) if by_part else (texts.fill_null(""), np.arange(len(texts) + 1))
            coded = parts.dictionary_encode()
            sizes = [np.zeros(0, np.int64)]
            for low in range(0, len(coded.dictionary), _AT_ONCE):
                ids = tokenizer.encode(coded.dictionary.slice(low, _AT_ONCE).to_pylist(), num_threads=1)
                sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            sums = np.concatenate([[0], np.cumsum(np.concatenate(sizes)[coded.indices.to_numpy()])]) if len(parts) else np.zeros(1, np.int64)
            yield pa.record_batch({
                "key": batch.column(0), "n_bytes": pc.binary_length(texts).cast(pa.int64()).fill_null(0),
                "n_tokens": np.diff(sums[first]).astype(np.int64)})

    chosen = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(count, "key long, n_bytes long, n_tokens long").withColumnRenamed("key", key)
