"""Declared schemas of the listing tables."""

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The 21 nullable fields of a listing record, in record order.
LISTING_FIELDS = (
    ("id", StringType()),
    ("href", StringType()),
    ("price", LongType()),
    ("brand", StringType()),
    ("name_car", StringType()),
    ("year", LongType()),
    ("status", StringType()),
    ("kilometers", StringType()),
    ("origin", StringType()),
    ("type_car", StringType()),
    ("gear", StringType()),
    ("engine", StringType()),
    ("color", StringType()),
    ("interior_color", StringType()),
    ("seats", LongType()),
    ("doors", LongType()),
    ("transmission", StringType()),
    ("address", StringType()),
    ("published_date", StringType()),
    ("updated_at", StringType()),
    ("deleted_at", StringType()),
)
LISTING_COLUMNS = tuple(name for name, _ in LISTING_FIELDS)
LISTING_SCHEMA = StructType([StructField(n, t, True) for n, t in LISTING_FIELDS])

# Fields a search card carries into the daily snapshot.
SNAPSHOT_COLUMNS = ("id", "href", "price", "updated_at")

# The 16 fields a detail page fills in.
DETAIL_COLUMNS = (
    "brand", "name_car", "year", "status", "kilometers", "origin", "type_car",
    "gear", "engine", "color", "interior_color", "seats", "doors",
    "transmission", "address", "published_date",
)

# A scoring request: a listing record without id and price.
REQUEST_FIELDS = tuple((n, t) for n, t in LISTING_FIELDS if n not in ("id", "href", "price"))

# The typed warehouse row: 21 cleaned columns plus the district.
WAREHOUSE_FIELDS = (
    ("id", StringType()),
    ("href", StringType()),
    ("price", LongType()),
    ("brand", StringType()),
    ("name_car", StringType()),
    ("year", IntegerType()),
    ("status", StringType()),
    ("kilometers", LongType()),
    ("origin", StringType()),
    ("type_car", StringType()),
    ("gear", StringType()),
    ("engine", StringType()),
    ("color", StringType()),
    ("interior_color", StringType()),
    ("seats", IntegerType()),
    ("doors", IntegerType()),
    ("transmission", StringType()),
    ("address", StringType()),
    ("published_date", TimestampType()),
    ("updated_at", TimestampType()),
    ("deleted_at", TimestampType()),
    ("district", StringType()),
)
WAREHOUSE_COLUMNS = tuple(n for n, _ in WAREHOUSE_FIELDS)
WAREHOUSE_SCHEMA = StructType([StructField(n, t, True) for n, t in WAREHOUSE_FIELDS])

# Columns of the model's train and test sets, in order.
TRAINING_COLUMNS = (
    "id", "price", "brand", "name_car", "year", "kilometers", "origin",
    "type_car", "gear", "engine", "color", "interior_color", "seats", "doors",
    "transmission", "split",
)
