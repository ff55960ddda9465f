"""Values that lenient parsers would take: each has one defined reading."""

from __future__ import annotations

import html

from datetime import datetime

from pyspark.sql import functions as F

from autolot.functions.text import decode_entities, format_thousands
from autolot.operators import clean, snapshot


def values(spark, kind, texts, convert):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"i int, v {kind}")
    return [r[0] for r in frame.orderBy("i").select(convert(F.col("v"))).collect()]


def test_dates_need_their_shape(spark):
    found = values(spark, "string", ["5/03/2024", "05/03/2024", "005/03/2024", "5/03/+12024", "31/02/2024", "5/03/24", None], clean.local_date)
    assert found == [datetime(2024, 3, 5)] * 2 + [None] * 5


def test_times_need_a_date(spark):
    found = values(spark, "string", ["2024-03-05", "2024-03-05 12:30:00", "12:30", "", None], clean.iso_timestamp)
    assert found == [datetime(2024, 3, 5), datetime(2024, 3, 5, 12, 30), None, None, None]


def test_whole_prices_keep_every_digit(spark):
    assert values(spark, "bigint", [9007199254740993, -1234, 0, None], format_thousands) == ["9,007,199,254,740,993", "-1,234", "0", None]
    assert values(spark, "double", [1234567.9, -0.5], format_thousands) == ["1,234,567", "0"]


def test_references_are_decoded_once(spark):
    texts = ["&agrave;&hellip; &#00000273;&#x1EA1;", "&#38;lt; &amp;amp;", "&unknown; & &#0; &#x110000; &#99999999999;", "a;b", None]
    assert values(spark, "string", texts, decode_entities) == ["à… đạ".replace("đ", chr(273)), "&lt; &amp;", html.unescape(texts[2]), "a;b", None]


def test_a_day_without_codes_is_counted(spark):
    state = spark.createDataFrame([("a",)], "id string")
    cards = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d1", None), ("d2", None)], "crawl_date string, id string")
    found = snapshot.change_counts(state, cards, by=["crawl_date"]).collect()
    assert sorted(map(tuple, found)) == [("d1", 2, 1, 2), ("d2", 0, 0, 1)]
