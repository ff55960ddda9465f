"""Round trips of the file sources and sinks."""

from __future__ import annotations

from autolot.schemas import LISTING_SCHEMA
from autolot.sources import files


def rows(spark):
    base = {f.name: None for f in LISTING_SCHEMA.fields}
    a = dict(base, id="Mã: 1", href="h,1", price=5, year=2019, address='Số "9", Cầu Giấy\nHà Nội', seats=None)
    b = dict(base, id="Mã: 2", price=None, year=None, kilometers="-")
    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_SCHEMA.fields) for r in (a, b)], LISTING_SCHEMA)


def test_csv_round_trip_keeps_nulls_quotes_and_newlines(spark, tmp_path):
    df = rows(spark)
    path = str(tmp_path / "state.csv")
    files.write_raw_csv(df, path)
    back = files.read_state(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_state_is_empty_and_parquet_round_trip(spark, tmp_path):
    assert files.read_state(spark, str(tmp_path / "nothing")).count() == 0
    df = rows(spark)
    files.write_table(df, str(tmp_path / "t"))
    assert sorted(files.read_state(spark, str(tmp_path / "t")).collect()) == sorted(df.collect())


def test_integer_text_with_decimal_point_reads(spark, tmp_path):
    p = tmp_path / "raw.csv"
    p.write_text("id,year,seats\nMã: 1,2019.0,5\n")
    row = files.read_raw(spark, str(p)).first()
    assert (row["year"], row["seats"]) == (2019, 5)


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", "created")], "id string, change string")
    files.write_report(df, str(tmp_path / "r"))
    assert files.read_report(spark, str(tmp_path / "r"), df.schema).collect() == df.collect()
