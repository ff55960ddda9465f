"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolot.sources.files import read_state, read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name))


def listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing state; a missing table is an empty state."""
    return read_state(spark, table_path(data_dir, "listing_state"))
