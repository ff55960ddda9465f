"""How far requests are from what a model has seen in training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGED = ("year", "kilometers")
LISTED = ("brand", "name_car", "origin", "type_car", "gear", "engine", "color", "interior_color", "transmission", "seats", "doors")


def _long(rows: DataFrame, keep: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """A row per field, with its value as text."""
    texts = rows.select(*keep, *[F.col(f).cast("string").alias(f) for f in fields])
    return texts.unpivot(list(keep), list(fields), "field", "value")


def training_profile(train: DataFrame, ranged: Sequence[str] = RANGED, listed: Sequence[str] = LISTED) -> DataFrame:
    """What training rows hold: each value of the ``listed`` fields, and the range of the ``ranged`` ones.

    Returns ``field, value, low, high``; a range has no value and the other way round.
    """
    number = F.col("value").cast("double")
    ranges = _long(train, [], ranged).groupBy("field").agg(F.lit(None).cast("string").alias("value"), F.min(number).alias("low"), F.max(number).alias("high"))
    nothing = F.lit(None).cast("double")
    values = _long(train, [], listed).filter("value IS NOT NULL").distinct()
    return values.select("field", "value", nothing.alias("low"), nothing.alias("high")).unionByName(ranges)


def drift(requests: DataFrame, profile: DataFrame, day: str = "day", ranged: Sequence[str] = RANGED, listed: Sequence[str] = LISTED) -> DataFrame:
    """Per day and field: requests, those without a value, and those with one outside the profile.

    Equal values of a day are counted before they are looked up, so a frequent value is
    one row of the join.
    """
    counted = _long(requests, [day], [*ranged, *listed]).groupBy(day, "field", "value").agg(F.count("*").alias("n"))
    known = profile.filter("value IS NOT NULL").select("field", "value", F.lit(True).alias("_known"))
    ranges = profile.filter("value IS NULL").select("field", "low", "high")
    found = counted.join(known, ["field", "value"], "left").join(ranges, "field", "left")
    number = F.col("value").try_cast("double")
    inside = F.when(F.col("field").isin(list(ranged)), number.between(F.col("low"), F.col("high"))).otherwise(F.col("_known"))
    unseen = F.col("value").isNotNull() & ~F.coalesce(inside, F.lit(False))
    total = F.lit(0).cast("bigint")
    return found.groupBy(day, "field").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(total)).alias("missing"),
        F.sum(F.when(unseen, F.col("n")).otherwise(total)).alias("unseen"))
