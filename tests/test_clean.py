"""Hand cases of the cleaning steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from autolot.operators import clean, prepare
from autolot.schemas import LISTING_SCHEMA, WAREHOUSE_COLUMNS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_id_keeps_leading_zeros_and_gives_empty_without_digits(spark):
    out = one_col(spark, ["Mã: 0042", "-", " Mã: 7\n", None]).select(clean.normalized_id(F.col("v"))).collect()
    assert [r[0] for r in out] == ["0042", "", "7", None]


def test_quantity_drops_separators_units_and_points(spark):
    vals = ["50,000 Km", "1.5 Km", "-", None, "99999999999999999999 Km"]
    out = one_col(spark, vals).select(clean.quantity(F.col("v"))).collect()
    assert [r[0] for r in out] == [50000, 15, None, None, None]


def test_local_date_needs_two_digit_month(spark):
    out = one_col(spark, ["5/03/2024", "5/3/2024", "31/02/2024", "x", None]).select(
        clean.local_date(F.col("v"))).collect()
    assert [r[0] for r in out] == [dt.datetime(2024, 3, 5), None, None, None, None]


def test_iso_timestamps(spark):
    out = one_col(spark, ["2024-03-15", "2024-03-15T10:30:00", "soon", None]).select(
        clean.iso_timestamp(F.col("v"))).collect()
    assert [r[0] for r in out] == [dt.datetime(2024, 3, 15), dt.datetime(2024, 3, 15, 10, 30), None, None]


def test_gazetteer_priority_case_and_accents(spark):
    vals = ["Q. ĐỐNG ĐA", "Tây Hồ, gần Long Biên", "Cau Giay", None, "-"]
    out = one_col(spark, vals).select(clean.gazetteer_match(F.col("v"))).collect()
    assert [r[0] for r in out] == ["Đống Đa", "Long Biên", None, None, None]


def test_floored_count(spark):
    out = one_col(spark, ["5.9", "abc", "0", None]).select(clean.floored_count(F.col("v"))).collect()
    assert [r[0] for r in out] == [5, None, 0, None]


def test_nullify_sentinel_only_exact_dash(spark):
    df = spark.createDataFrame([("-", 1), ("a-b", 2), ("", 3), (" - ", 4)], "s string, n int")
    assert [r["s"] for r in clean.nullify_sentinel(df).orderBy("n").collect()] == [None, "a-b", "", " - "]


def _listing(**kw):
    row = {f.name: None for f in LISTING_SCHEMA.fields}
    row.update(kw)
    return tuple(row[f.name] for f in LISTING_SCHEMA.fields)


def test_clean_listings_dedupes_on_latest_then_smallest_href(spark):
    rows = [
        _listing(id="Mã: 1", href="b", updated_at="2024-01-02", price=5),
        _listing(id="Mã: 1", href="a", updated_at="2024-01-02", price=6),
        _listing(id="Mã: 01", href="c", updated_at="2024-01-01", price=7),
        _listing(id=" Mã: 1\n", href="z", updated_at="2023-12-31", price=8),
        _listing(id="-", href="x", updated_at="2024-01-01", price=9),
        _listing(id="Mã: ", href=None, updated_at="2024-01-03", price=10),
        _listing(id="Mã: 2", href="d", updated_at=None, price=11, deleted_at="2024-01-01"),
    ]
    out = {r["id"]: r for r in clean.clean_listings(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()}
    assert set(out) == {"1", "01", "", "2"}
    assert out["1"]["href"] == "a" and out["1"]["price"] == 6
    assert out[""]["price"] == 10
    assert out["2"]["deleted_at"] == dt.datetime(2024, 1, 1)
    assert list(out["1"].asDict()) == list(WAREHOUSE_COLUMNS)


def test_dedupe_is_one_aggregation_without_python(spark):
    rows = [_listing(id="Mã: 1", href="a", updated_at="2024-01-01")]
    plan = clean.clean_listings(spark.createDataFrame(rows, LISTING_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_default_zeros_and_outlier_bounds(spark):
    df = spark.createDataFrame([
        ("a", 100_000_000_000, 10, 2015, 5, 5),
        ("b", 1, 500_000, 2015, 5, 5),
        ("c", 1, 10, None, 5, 5),
        ("d", 1, 10, 2010, 7, 0),
        ("e", 1, 10, 2010, 0, 4),
    ], "id string, price bigint, kilometers bigint, year int, seats int, doors int")
    kept = {r["id"]: r for r in prepare.filter_outliers(prepare.default_zeros(df)).collect()}
    assert set(kept) == {"d", "e"}
    assert kept["d"]["doors"] == 4 and kept["e"]["seats"] == 4


def test_split_is_seeded_hash_independent_of_partitioning(spark):
    ids = spark.range(0, 2000).select(F.col("id").cast("string").alias("id"))
    a = prepare.train_test_split(ids).collect()
    b = prepare.train_test_split(ids.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert 0.75 < share < 0.85
    nul = spark.createDataFrame([(None,)], "id string")
    assert prepare.train_test_split(nul).first()["split"] == "test"


def test_price_text_truncates_toward_zero_with_thousands_separators(spark):
    from autolot.functions.text import format_thousands
    df = spark.createDataFrame([(1, 1234567.9), (2, -1234.9), (3, None), (4, 100000000000.0)], "n int, p double")
    out = [r[0] for r in df.orderBy("n").select(format_thousands(F.col("p"))).collect()]
    assert out == ["1,234,567", "-1,234", None, "100,000,000,000"]
