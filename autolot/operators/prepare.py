"""From warehouse rows to the model's train and test sets.

Defaults, the outlier filter, the seeded split and the feature
projection are all narrow transformations: no shuffle.  The split hashes
each id with its seed, so membership never depends on partitioning or
row order (unlike ``randomSplit``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot import presets
from autolot.schemas import TRAINING_COLUMNS


def default_zeros(df: DataFrame, defaults: dict[str, int] | None = None) -> DataFrame:
    """A zero count becomes its default; NULL and other values stay."""
    defaults = defaults or {c: presets.ZERO_COUNT_DEFAULT for c in presets.COUNT_CATEGORY_COLUMNS}
    return df.withColumns({
        c: F.when(F.col(c) == 0, F.lit(d).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, d in defaults.items()
    })


def outlier_condition(max_price: int = presets.MAX_PRICE, max_km: int = presets.MAX_KILOMETERS,
                      min_year: int = presets.MIN_YEAR, max_seats: int = presets.MAX_SEATS) -> Column:
    """True inside the model's bounds; NULL (so dropped by a filter) when a bounded column is NULL.

    Kept as plain comparisons so a filter on a stored table pushes them
    into the Parquet scan.
    """
    return ((F.col("price") < max_price) & (F.col("kilometers") < max_km)
            & (F.col("year") >= min_year) & (F.col("seats") <= max_seats))


def filter_outliers(df: DataFrame, **bounds) -> DataFrame:
    """Keep rows inside the price, mileage, year and seat bounds."""
    return df.filter(outlier_condition(**bounds))


def split_bucket(key: Column, seed: int = presets.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' + key) as an unsigned int, modulo 100."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("bigint")
    return h % 100


def train_test_split(df: DataFrame, key: str = "id", train: int = presets.TRAIN_SHARE,
                     seed: int = presets.SPLIT_SEED, out: str = "split") -> DataFrame:
    """Add ``split``: 'train' when the id's seeded bucket is below ``train``, else 'test'.

    A NULL key is 'test'.  ``train`` is a share out of 100.
    """
    bucket = split_bucket(F.col(key), seed)
    return df.withColumn(out, F.when(bucket < train, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, train: float = 0.8, seed: int = presets.SPLIT_SEED):
    """Spark's ``randomSplit`` as an option; membership depends on partitioning."""
    return df.randomSplit([train, 1.0 - train], seed)


def drop_non_features(df: DataFrame, cols: Iterable[str] = presets.NON_FEATURE_COLUMNS) -> DataFrame:
    """Drop columns that never feed the model; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def cast_to_category(df: DataFrame, cols: Iterable[str] = presets.COUNT_CATEGORY_COLUMNS) -> DataFrame:
    """Counts as decimal text, so they are encoded as categories, not scaled."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols if c in df.columns})


def split_features_label(df: DataFrame, key: str = "id", label: str = "price"):
    """Features (with the key) and the label (with the key) as two frames."""
    return df.drop(label), df.select(key, label)


def prepare_training_set(warehouse: DataFrame, apply_rules: bool = True, key: str = "id",
                         train: int = presets.TRAIN_SHARE, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Warehouse rows to labelled train/test rows with a ``split`` column.

    Zero counts get defaults and outliers are dropped before the split
    (``apply_rules=False`` skips both); rows without a price never train
    or test.  Seats and doors become text.  The key is carried as a
    non-feature column.
    """
    df = warehouse
    if apply_rules:
        df = filter_outliers(default_zeros(df))
    df = df.filter(F.col("price").isNotNull())
    df = train_test_split(drop_non_features(df), key=key, train=train, seed=seed)
    df = cast_to_category(df)
    return df.select(*TRAINING_COLUMNS)
