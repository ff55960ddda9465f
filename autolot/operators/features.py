"""Feature engineering fitted on training rows and applied unchanged to any rows.

Every step is a built-in MLlib stage (``Imputer``, ``SQLTransformer``,
``VectorAssembler``, the scalers, ``StringIndexer``, ``OneHotEncoder``),
so a fitted preprocessing is one ``PipelineModel`` that saves, loads and
scores batches or streams alike.  Fitting needs only aggregated
statistics (means, deviations, label counts) on Spark's driver; the rows stay
on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer, MaxAbsScaler, MinMaxScaler, OneHotEncoder, SQLTransformer, StandardScaler,
    StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType,
)

from autolot import presets

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
SCALERS = ("standard", "minmax", "maxabs")
ENCODERS = ("label", "onehot")

ROLE_SCHEMA = StructType([
    StructField("column", StringType()), StructField("role", StringType()),
    StructField("distinct_values", LongType()),
])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ------------------------------------------------------------------ roles

def infer_column_roles(train: DataFrame, label: str = "price", max_card: int = presets.MAX_CATEGORY_CARDINALITY,
                       exclude: Sequence[str] = ("id", "split")) -> DataFrame:
    """Role of each column: 'numeric' by type; 'category' for text or boolean with at most
    ``max_card`` distinct values, NULL counting as one; else 'excluded'.

    Distinct values are counted in one pass: the text columns are
    unpivoted to (column, value) pairs, made distinct (partially on the map
    side) and counted per column.
    """
    spark = train.sparkSession
    fields = [f for f in train.schema.fields if f.name not in (label, *exclude)]
    text = [f.name for f in fields if isinstance(f.dataType, (StringType, BooleanType))]
    kinds = spark.createDataFrame(
        [(f.name, "numeric" if isinstance(f.dataType, NUMERIC_TYPES)
          else "text" if f.name in text else "other", i) for i, f in enumerate(fields)],
        "column string, kind string, pos int")
    if text:
        long = train.select(*[F.col(c).cast("string").alias(c) for c in text]).unpivot(
            [], text, "column", "value")
        counts = long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    else:
        counts = spark.createDataFrame([], "column string, distinct_values bigint")
    j = kinds.join(F.broadcast(counts), "column", "left")
    role = (F.when(F.col("kind") == "numeric", F.lit("numeric"))
            .when((F.col("kind") == "text") & (F.coalesce(F.col("distinct_values"), F.lit(0)) <= max_card),
                  F.lit("category"))
            .otherwise(F.lit("excluded")))
    dv = F.when(F.col("kind") == "text", F.coalesce(F.col("distinct_values"), F.lit(0)))
    return j.orderBy("pos").select("column", role.alias("role"), dv.cast("bigint").alias("distinct_values"))


@dataclass(frozen=True)
class Roles:
    """Numeric and category feature columns, in input column order."""

    numeric: tuple[str, ...]
    category: tuple[str, ...]


def column_roles(train: DataFrame, label: str = "price", max_card: int = presets.MAX_CATEGORY_CARDINALITY,
                 exclude: Sequence[str] = ("id", "split")) -> Roles:
    """Infer roles once (one small result row per column) for building a pipeline."""
    rows = infer_column_roles(train, label, max_card, exclude).collect()
    return Roles(tuple(r["column"] for r in rows if r["role"] == "numeric"),
                 tuple(r["column"] for r in rows if r["role"] == "category"))


def approx_column_cardinality(train: DataFrame, exclude: Sequence[str] = ("id", "split"),
                              rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of each text column's distinct non-NULL values, and whether it has NULLs.

    The text columns are unpivoted to (column, value) pairs and aggregated
    per column, so each group carries one sketch; partial sketches merge
    across partitions and no value is shuffled.
    """
    cols = [f.name for f in train.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    long = train.select(*cols).unpivot([], cols, "column", "value")
    return long.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
        (F.count_if(F.col("value").isNull()) > 0).alias("has_null"),
    )


# ------------------------------------------------------------------ stages

def imputer(cols: Sequence[str], strategy: str = "mean", relative_error: float = 0.001) -> Imputer:
    """Fills NULL and NaN in place; the output keeps the column's type (a mean of 3.75 fills 3 in an int)."""
    return Imputer(inputCols=list(cols), outputCols=list(cols), strategy=strategy, relativeError=relative_error)


def power_names(cols: Sequence[str] = presets.POWER_COLUMNS, degrees: Sequence[int] = presets.POWER_DEGREES) -> list[str]:
    """``<col>_exp_<n>`` in the order col1^2, col2^2, col1^3, col2^3."""
    return [f"{c}_exp_{d}" for d in degrees for c in cols]


def fill_and_power_stage(categories: Sequence[str], power_cols: Sequence[str] = presets.POWER_COLUMNS,
                         degrees: Sequence[int] = presets.POWER_DEGREES,
                         fill: str = presets.UNKNOWN_CATEGORY) -> SQLTransformer:
    """Adds ``<cat>__filled`` (NULL replaced by ``fill``) and the power columns."""
    lit = "'" + fill.replace("'", "''") + "'"
    exprs = [f"coalesce(CAST({_q(c)} AS STRING), {lit}) AS {_q(c + '__filled')}" for c in categories]
    exprs += [f"pow(CAST({_q(c)} AS DOUBLE), {d}) AS {_q(f'{c}_exp_{d}')}" for d in degrees for c in power_cols]
    return SQLTransformer(statement="SELECT *" + "".join(", " + e for e in exprs) + " FROM __THIS__")


def scaler(kind: str, input_col: str, output_col: str):
    """The named scaler stage; an unknown name raises ``ValueError``."""
    if kind == "standard":
        return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)
    if kind == "minmax":
        return MinMaxScaler(inputCol=input_col, outputCol=output_col)
    if kind == "maxabs":
        return MaxAbsScaler(inputCol=input_col, outputCol=output_col)
    raise ValueError(f"unknown scaler {kind!r}; expected one of {SCALERS}")


def label_indexer(inputs: Sequence[str], outputs: Sequence[str]) -> StringIndexer:
    """Index by falling training frequency, ties in code-point order; NULL and unseen share the next index."""
    return StringIndexer(inputCols=list(inputs), outputCols=list(outputs), handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def one_hot(inputs: Sequence[str], outputs: Sequence[str]) -> OneHotEncoder:
    """One slot per training label; the shared unseen index maps to all zeros.

    The label indexer already reserves its last index for unseen and NULL
    values, so dropping the encoder's last category removes exactly that
    slot.
    """
    return OneHotEncoder(inputCols=list(inputs), outputCols=list(outputs), dropLast=True, handleInvalid="error")


def preprocessing_stages(roles: Roles, imputer_strategy: str = "mean", scaler_kind: str = "standard",
                         encoder: str = "label", output_col: str = "features",
                         power_cols: Sequence[str] = presets.POWER_COLUMNS,
                         degrees: Sequence[int] = presets.POWER_DEGREES) -> list:
    """Impute, fill and add powers, scale, encode, assemble: the stages in order."""
    if scaler_kind not in SCALERS:
        raise ValueError(f"unknown scaler {scaler_kind!r}; expected one of {SCALERS}")
    if encoder not in ENCODERS:
        raise ValueError(f"unknown encoder {encoder!r}; expected one of {ENCODERS}")
    powered = [c for c in power_cols if c in roles.numeric]
    numeric = list(roles.numeric) + power_names(powered, degrees)
    filled = [c + "__filled" for c in roles.category]
    indexed = [c + "__index" for c in roles.category]
    stages = []
    if roles.numeric:
        stages.append(imputer(roles.numeric, imputer_strategy))
    stages.append(fill_and_power_stage(roles.category, powered, degrees))
    parts = []
    if numeric:
        stages.append(VectorAssembler(inputCols=numeric, outputCol="__numeric"))
        stages.append(scaler(scaler_kind, "__numeric", "__scaled"))
        parts.append("__scaled")
    if roles.category:
        stages.append(label_indexer(filled, indexed))
        if encoder == "onehot":
            hot = [c + "__onehot" for c in roles.category]
            stages.append(one_hot(indexed, hot))
            parts += hot
        else:
            parts += indexed
    stages.append(VectorAssembler(inputCols=parts, outputCol=output_col))
    return stages


def fit_preprocessing(train: DataFrame, roles: Roles | None = None, imputer_strategy: str = "mean",
                      scaler_kind: str = "standard", encoder: str = "label", label: str = "price") -> PipelineModel:
    """Fit the whole preprocessing on training rows."""
    roles = roles or column_roles(train, label)
    return Pipeline(stages=preprocessing_stages(roles, imputer_strategy, scaler_kind, encoder)).fit(train)


def features_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def preprocess(train: DataFrame, df: DataFrame, imputer_strategy: str = "mean", scaler_kind: str = "standard",
               encoder: str = "label", label: str = "price", keep: Sequence[str] = ("id", "split")) -> DataFrame:
    """Fit on ``train`` and turn every row of ``df`` into its feature array."""
    model = fit_preprocessing(train, None, imputer_strategy, scaler_kind, encoder, label)
    return features_array(model.transform(df)).select(*keep, "features")


# ------------------------------------------------------------------ single steps

def impute_numeric(train: DataFrame, df: DataFrame, cols: Sequence[str] = ("year", "kilometers"),
                   strategy: str = "mean", relative_error: float = 0.001) -> DataFrame:
    """Fill NULL/NaN in ``cols`` with the training mean (or median/mode), in the column's own type."""
    return imputer(cols, strategy, relative_error).fit(train).transform(df)


def fill_categories(df: DataFrame, cols: Sequence[str], value: str = presets.UNKNOWN_CATEGORY) -> DataFrame:
    """NULL categories become ``value``; other values, '' included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def power_features(df: DataFrame, cols: Sequence[str] = presets.POWER_COLUMNS,
                   degrees: Sequence[int] = presets.POWER_DEGREES) -> DataFrame:
    """Add ``<col>_exp_<n>`` as doubles: squares of all columns, then cubes; no cross terms."""
    return df.withColumns({f"{c}_exp_{d}": F.pow(F.col(c).cast("double"), d) for d in degrees for c in cols})


def scale(train: DataFrame, df: DataFrame, cols: Sequence[str], kind: str = "standard") -> DataFrame:
    """Scale ``cols`` with statistics fitted on ``train``; returns ``df`` with them as doubles."""
    stages = [VectorAssembler(inputCols=list(cols), outputCol="__v", handleInvalid="keep"),
              scaler(kind, "__v", "__s")]
    model = Pipeline(stages=stages).fit(train)
    out = model.transform(df).withColumn("__a", vector_to_array(F.col("__s")))
    return out.withColumns({c: F.col("__a")[i] for i, c in enumerate(cols)}).drop("__v", "__s", "__a")


def scale_standard(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / sample deviation; a constant column gives 0."""
    return scale(train, df, cols, "standard")


def scale_minmax(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0.5."""
    return scale(train, df, cols, "minmax")


def scale_maxabs(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """x / max |x|; an all-zero column gives 0."""
    return scale(train, df, cols, "maxabs")


def encode_labels(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_index`` (double) by training frequency; NULL and unseen share the last index."""
    return label_indexer(cols, [c + "_index" for c in cols]).fit(train).transform(df)


def encode_one_hot(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_onehot`` vectors with one slot per training label; unseen and NULL are all zeros."""
    idx = [c + "__index" for c in cols]
    model = Pipeline(stages=[label_indexer(cols, idx), one_hot(idx, [c + "_onehot" for c in cols])]).fit(train)
    return model.transform(df).drop(*idx)


def assemble_features(df: DataFrame, numeric: Sequence[str], categories: Sequence[str],
                      output_col: str = "features") -> DataFrame:
    """One vector per row: the numeric columns, then the category codes, unscaled."""
    return VectorAssembler(inputCols=[*numeric, *categories], outputCol=output_col).transform(df)
