"""Details filled from later fetches, against a plain-Python version."""

from __future__ import annotations

from datetime import datetime

import pytest

from autolot import presets
from autolot.plans import pages
from tests.test_brute_force import load, python_details


def digits(text):
    run = "".join(c if c.isdigit() else " " for c in (text or "").replace(".", "")).split()
    return int(run[0]) if run else None


def fields(html: str) -> dict:
    found = python_details(html)
    specs = {column: found["pairs"].get(label) for label, column in presets.SPEC_LABELS}
    return {**found, **specs, **{column: digits(specs[column]) for column in presets.INT_SPEC_COLUMNS}}


def test_spec_pairs_of_later_fetches(spark, tiny):
    want = {}
    for row in load(tiny, "detail_retries"):
        if row["http_status"] == 200:
            for label, value in python_details(row["html"])["pairs"].items():
                want[row["url"], row["fetched_at"].replace(tzinfo=None), label] = value
    got = {(r["url"], r["fetched_at"], r["label"]): r["value"] for r in pages.extract_spec_pairs_entities(spark, tiny).collect()}
    assert got == want and isinstance(next(iter(got))[1], datetime)
