"""Listings, versions and requests over time, against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from autolot.operators import drift
from autolot.schemas import LISTING_SCHEMA
from autolot.sources import files
from tests.test_brute_force import load


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_drift_of_ranges_and_values(spark):
    columns = ", ".join(f"{f} {'int' if f in drift.RANGED else 'string'}" for f in (*drift.RANGED, *drift.LISTED))
    def rows(*values):
        return [(year, None, brand, *[None] * 10) for year, brand in values]
    train = spark.createDataFrame(rows((2010, "A"), (2020, "b")), columns)
    requests = spark.createDataFrame([(1, *row) for row in rows((2009, "a"), (2010, "A"), (2015, "A "), (None, "A"))], "day int, " + columns)
    found = {r["field"]: tuple(r)[2:] for r in drift.drift(requests, drift.training_profile(train)).collect()}
    assert (found["year"], found["brand"], found["kilometers"]) == ((4, 1, 1), (4, 0, 2), (4, 4, 0))


TEXTS = [
    None, "", " ", "\\N", "\\", "\\\\N", "NULL", "NaN", "-", '"', '""', "a,b", "a\nb", "a\r\nb\r", "\\n", "\\\n", "\\\\n\\", "\ttab ", "007", "1.0",
    "é", "é", " x\x85", "\x00", "#c", "'", '\\"', "\n", "🙂",
]


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [tuple(text if f.dataType.simpleString() == "string" else i if text else None for f in LISTING_SCHEMA.fields) for i, text in enumerate(TEXTS)]
    first = spark.createDataFrame([*rows, rows[3]], LISTING_SCHEMA)
    for name in ("a.csv", "b.csv"):
        files.write_raw_csv(first, str(tmp_path / name))
        first = files.read_state(spark, str(tmp_path / name))
        assert Counter(map(tuple, first.collect())) == Counter([*rows, rows[3]])
