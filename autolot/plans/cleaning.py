"""Cleaning jobs: the typed warehouse and reports of each cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.text import format_thousands
from autolot.presets import HANOI_DISTRICTS
from autolot.operators import clean, prepare
from autolot.plans.tables import listing_state
from autolot.schemas import TRAINING_COLUMNS
from autolot.sources.files import publish_table, read_state, read_table, table_path, write_table
from autolot.workspace import new_run_dir


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored code next to its digits-only form (leading zeros kept)."""
    s = listing_state(spark, data_dir)
    return s.select(F.col("id").alias("raw_id"), "href", clean.normalized_id(F.col("id")).alias("id"))


def parse_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored mileage text next to its whole number of kilometres."""
    s = listing_state(spark, data_dir)
    return s.select("id", "href", F.col("kilometers").alias("kilometers_raw"),
                    clean.quantity(F.col("kilometers")).alias("kilometers"))


def parse_published_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored publish date text next to its timestamp (pattern d/MM/yyyy)."""
    s = listing_state(spark, data_dir)
    return s.select("id", "href", F.col("published_date").alias("published_raw"),
                    clean.local_date(F.col("published_date")).alias("published_date"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-seen and deletion dates of each stored row as timestamps."""
    s = listing_state(spark, data_dir)
    return clean.parse_timestamps(s.select("id", "href", "updated_at", "deleted_at"))


def match_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district each seller address names, by the gazetteer's priority."""
    s = listing_state(spark, data_dir)
    return clean.match_gazetteer(s.select("id", "href", "address"))


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year as int and price as bigint; values that do not fit are NULL."""
    s = listing_state(spark, data_dir)
    return clean.safe_cast(s.select("id", "href", "year", "price"))


def floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat and door counts rounded down to ints."""
    s = listing_state(spark, data_dir)
    return clean.floor_counts(s.select("id", "href", "seats", "doors"))


def nullify_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state with the site's '-' placeholder as NULL in every text column."""
    return clean.nullify_sentinel(listing_state(spark, data_dir))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned id: the most recently seen row, and how many rows share the id."""
    s = listing_state(spark, data_dir)
    keyed = s.select(clean.normalized_id(F.col("id")).alias("id"), "href",
                     clean.iso_timestamp(F.col("updated_at")).alias("updated_at"))
    return clean.dedupe_by_key(keyed, count_as="copies")


def build_warehouse(spark: SparkSession, state_path: str, warehouse_root: str) -> DataFrame:
    """Clean the raw state at ``state_path`` into a new warehouse version under ``warehouse_root``.

    The new version replaces the previous one as the current warehouse
    (readers use ``read_published``); older versions are kept, so a reader
    of the previous version is never cut off.  Returns a scan of the new
    version.
    """
    path = publish_table(spark, clean.clean_listings(read_state(spark, state_path)), warehouse_root)
    return read_table(spark, path)


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed warehouse of the stored state: one row per cleaned id, with district."""
    return build_warehouse(spark, table_path(data_dir, "listing_state"), new_run_dir(spark, "warehouse"))


def warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse as a lazy plan over the stored state (nothing written)."""
    return clean.clean_listings(listing_state(spark, data_dir))


def live_listings_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live (not soft-deleted) listings and their mean asking price per district."""
    wh = warehouse(spark, data_dir)
    return (wh.filter(F.col("deleted_at").isNull())
            .groupBy("district")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg(F.col("price").cast("double")).alias("avg_price")))


def format_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored asking price written with comma thousands separators."""
    s = listing_state(spark, data_dir)
    return s.select("id", "href", "price", format_thousands(F.col("price")).alias("price_text"))


def default_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse seat and door counts with zero replaced by the default 4."""
    return prepare.default_zeros(warehouse(spark, data_dir)).select("id", "seats", "doors")


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse listings inside the model's price, mileage, year and seat bounds."""
    wh = prepare.default_zeros(warehouse(spark, data_dir))
    return prepare.filter_outliers(wh).select("id", "price", "kilometers", "year", "seats")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse listing's split, from a seeded hash of its id."""
    return prepare.train_test_split(warehouse(spark, data_dir).select("id"))


def drop_non_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse listings projected to the model's columns, id kept as key."""
    return prepare.drop_non_features(warehouse(spark, data_dir))


def cast_to_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse seat and door counts as text categories."""
    return prepare.cast_to_category(warehouse(spark, data_dir).select("id", "seats", "doors"))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled train/test rows as a lazy plan (nothing written)."""
    return prepare.prepare_training_set(warehouse(spark, data_dir))


def write_training_sets(rows: DataFrame, out: str) -> None:
    """Write train and test rows as one Parquet table partitioned by split."""
    write_table(rows, out, partition_by=("split",))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the train and test sets; returns a scan of them."""
    out = new_run_dir(spark, "training_set") + "/sets"
    write_training_sets(training_rows(spark, data_dir), out)
    return read_table(spark, out).select(*TRAINING_COLUMNS)



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

def _district_case(col: str) -> str:
    whens = " ".join(
        f"WHEN contains(lower({col}), lower('{d}')) THEN '{d}'" for d in HANOI_DISTRICTS)
    return f"CASE {whens} END"


# Per-row cleaning of listing_state into typed warehouse columns.
TYPED_LISTINGS_SQL = f"""
SELECT regexp_replace(id, '[^0-9]', '', 'g') AS id,
       NULLIF(href, '-') AS href,
       TRY_CAST(price AS BIGINT) AS price,
       NULLIF(brand, '-') AS brand, NULLIF(name_car, '-') AS name_car,
       TRY_CAST(year AS INTEGER) AS year, NULLIF(status, '-') AS status,
       TRY_CAST(regexp_replace(kilometers, '[^0-9]', '', 'g') AS BIGINT) AS kilometers,
       NULLIF(origin, '-') AS origin, NULLIF(type_car, '-') AS type_car, NULLIF(gear, '-') AS gear,
       NULLIF(engine, '-') AS engine, NULLIF(color, '-') AS color, NULLIF(interior_color, '-') AS interior_color,
       TRY_CAST(floor(TRY_CAST(seats AS DOUBLE)) AS INTEGER) AS seats,
       TRY_CAST(floor(TRY_CAST(doors AS DOUBLE)) AS INTEGER) AS doors,
       NULLIF(transmission, '-') AS transmission, NULLIF(address, '-') AS address,
       CASE WHEN regexp_full_match(published_date, '[0-9]{{1,2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN try_strptime(published_date, '%d/%m/%Y') END AS published_date,
       TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
       TRY_CAST(deleted_at AS TIMESTAMP) AS deleted_at,
       NULLIF({_district_case('address')}, '-') AS district
FROM listing_state
"""

_WAREHOUSE_COLS = ("id, href, price, brand, name_car, year, status, kilometers, origin, type_car, gear, engine, "
                   "color, interior_color, seats, doors, transmission, address, published_date, updated_at, "
                   "deleted_at, district")
_TIE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _WAREHOUSE_COLS.split(", ")[1:])

# The warehouse: one row per cleaned id, latest updated_at, then smallest href.
WAREHOUSE_SQL = f"""
SELECT {_WAREHOUSE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, href ASC NULLS LAST,
                               {_TIE_ORDER}) AS _rn
  FROM ({TYPED_LISTINGS_SQL}) typed) ranked
WHERE _rn = 1
"""

# Labelled train/test rows of the warehouse.
TRAINING_ROWS_SQL = f"""
SELECT id, price, brand, name_car, year, kilometers, origin, type_car, gear, engine, color, interior_color,
       CAST(seats AS VARCHAR) AS seats, CAST(doors AS VARCHAR) AS doors, transmission,
       CASE WHEN ('0x' || substr(md5('38:' || id), 1, 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT * REPLACE (CASE WHEN seats = 0 THEN 4 ELSE seats END AS seats,
                        CASE WHEN doors = 0 THEN 4 ELSE doors END AS doors)
      FROM ({WAREHOUSE_SQL}) wh) d
WHERE price < 100000000000 AND kilometers < 500000 AND year >= 2010 AND seats <= 7 AND price IS NOT NULL
"""

REFERENCE_SQL = {
    "normalize_id": "SELECT id AS raw_id, href, regexp_replace(id, '[^0-9]', '', 'g') AS id FROM listing_state",
    "parse_mileage": """SELECT id, href, kilometers AS kilometers_raw,
        TRY_CAST(regexp_replace(kilometers, '[^0-9]', '', 'g') AS BIGINT) AS kilometers FROM listing_state""",
    "parse_published_date": """SELECT id, href, published_date AS published_raw,
        CASE WHEN regexp_full_match(published_date, '[0-9]{1,2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(published_date, '%d/%m/%Y') END AS published_date FROM listing_state""",
    "parse_timestamps": """SELECT id, href, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
        TRY_CAST(deleted_at AS TIMESTAMP) AS deleted_at FROM listing_state""",
    "match_district": f"SELECT id, href, address, {_district_case('address')} AS district FROM listing_state",
    "safe_cast": "SELECT id, href, TRY_CAST(year AS INTEGER) AS year, TRY_CAST(price AS BIGINT) AS price FROM listing_state",
    "floor_counts": """SELECT id, href, TRY_CAST(floor(TRY_CAST(seats AS DOUBLE)) AS INTEGER) AS seats,
        TRY_CAST(floor(TRY_CAST(doors AS DOUBLE)) AS INTEGER) AS doors FROM listing_state""",
    "nullify_sentinel": "SELECT " + ", ".join(
        f"NULLIF({c}, '-') AS {c}" if c not in ("price", "year", "seats", "doors") else c
        for c in ("id", "href", "price", "brand", "name_car", "year", "status", "kilometers", "origin", "type_car",
                  "gear", "engine", "color", "interior_color", "seats", "doors", "transmission", "address",
                  "published_date", "updated_at", "deleted_at")) + " FROM listing_state",
    "dedupe_listings": """SELECT id, href, updated_at, copies FROM (
        SELECT regexp_replace(id, '[^0-9]', '', 'g') AS id, href, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
               count(*) OVER (PARTITION BY regexp_replace(id, '[^0-9]', '', 'g')) AS copies,
               row_number() OVER (PARTITION BY regexp_replace(id, '[^0-9]', '', 'g')
                                  ORDER BY TRY_CAST(updated_at AS TIMESTAMP) DESC NULLS LAST, href ASC NULLS LAST) AS rn
        FROM listing_state) WHERE rn = 1""",
    "clean_warehouse": WAREHOUSE_SQL,
    "live_listings_by_district": f"""SELECT district, count(*) AS listings, avg(CAST(price AS DOUBLE)) AS avg_price
        FROM ({WAREHOUSE_SQL}) wh WHERE deleted_at IS NULL GROUP BY district""",
    "format_price": "SELECT id, href, price, format('{:,}', price) AS price_text FROM listing_state",
    "default_zeros": f"""SELECT id, CASE WHEN seats = 0 THEN 4 ELSE seats END AS seats,
        CASE WHEN doors = 0 THEN 4 ELSE doors END AS doors FROM ({WAREHOUSE_SQL}) wh""",
    "filter_outliers": f"""SELECT id, price, kilometers, year, seats FROM (
        SELECT id, price, kilometers, year, CASE WHEN seats = 0 THEN 4 ELSE seats END AS seats FROM ({WAREHOUSE_SQL}) wh)
        WHERE price < 100000000000 AND kilometers < 500000 AND year >= 2010 AND seats <= 7""",
    "train_test_split": f"""SELECT id, CASE WHEN ('0x' || substr(md5('38:' || id), 1, 8))::UBIGINT % 100 < 80
        THEN 'train' ELSE 'test' END AS split FROM ({WAREHOUSE_SQL}) wh""",
    "drop_non_features": f"""SELECT id, price, brand, name_car, year, kilometers, origin, type_car, gear, engine, color,
        interior_color, seats, doors, transmission FROM ({WAREHOUSE_SQL}) wh""",
    "cast_to_category": f"""SELECT id, CAST(seats AS VARCHAR) AS seats, CAST(doors AS VARCHAR) AS doors
        FROM ({WAREHOUSE_SQL}) wh""",
    "prepare_training_set": TRAINING_ROWS_SQL,
}
