"""Intermediate tables of corpus jobs, written where all executors can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from autolot.workspace import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: what follows doesn't compute ``df`` again, and a
    lost executor takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
