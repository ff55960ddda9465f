"""Jobs that run again in the same folder equal a run in a fresh one.

Snapshot rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from autolot.operators import extract
from autolot.plans.tables import table

DAYS = {1: ["a", "n"], 2: ["a", "b"], 3: ["b", "m"]}


def test_details_fetched_after_a_links_time_do_not_count(spark):
    links = spark.sql("SELECT 'a' AS id, 'h' AS href, timestamp'2024-03-21' AS until")
    details = spark.sql("""SELECT 'h' AS url, timestamp'2024-03-20 23:59:59' AS fetched_at, 'kept' AS brand
                           UNION ALL SELECT 'h', timestamp'2024-03-21', 'late'""")
    assert extract.latest_detail_per_key(links, details, fields=["brand"], before="until").collect() == [("a", "kept")]
