"""Python functions over sorted streams of rows, group by group.

A group of any size is read as a stream: a task holds one batch of it, and what
the function itself keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows that are put out at once.
BATCH_ROWS = 5_000
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}


def arrow_batches(rows: Iterable[tuple], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Put rows, given as tuples in the order of ``columns``, into record batches."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch({name: pa.array(values, _TYPES[kind]) for (name, kind), values in zip(columns.items(), zip(*part, strict=True), strict=True)})


def map_groups(df: DataFrame, order: list[str], function: Callable[[object, Iterator[tuple]], Iterable[tuple]], columns: dict[str, str]) -> DataFrame:
    """Apply ``function`` to the rows of each value of the first column of ``df``.

    The function gets the value and its rows, as tuples sorted by ``order`` (nulls
    first), and gives rows with ``columns``, a mapping of names to types.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = (out for key, group in groupby(rows, itemgetter(0)) for out in function(key, group))
        return arrow_batches(found, columns)

    key = df.columns[0]
    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in columns.items()))
