"""The daily model chain and reports of each of its steps.

The train/test sets are written once per run (partitioned by ``split``,
so reading one split prunes the other), the preprocessing is fitted once
on the training rows, and the feature table is written and shared by all
model fits.  Each fitted model is saved together with its preprocessing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from autolot import presets
from autolot.operators import evaluate, features, models, promotion
from autolot.plans.cleaning import TRAINING_ROWS_SQL, training_rows, write_training_sets
from autolot.plans.tables import table
from autolot.schemas import TRAINING_COLUMNS
from autolot.sources.files import read_table, write_report, write_table
from autolot.workspace import new_run_dir

CATS = list(presets.CATEGORY_COLUMNS)
NUMS = list(presets.NUMERIC_COLUMNS)
SCALED = list(presets.SCALED_COLUMNS)
#: Training rows that one task holds in memory while a model is fitted.
ROWS_PER_TASK = 50_000

RUN_SCHEMA = StructType([
    StructField("family", StringType()), StructField("version", IntegerType()),
    StructField("model_name", StringType()), StructField("run_id", StringType()),
    StructField("path", StringType()),
])


def training_sets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the train/test sets of the stored state under ``root`` and scan them."""
    root = root or new_run_dir(spark, "training")
    path = f"{root}/sets"
    write_training_sets(training_rows(spark, data_dir), path)
    return read_table(spark, path).select(*TRAINING_COLUMNS)


def train_rows(sets: DataFrame) -> DataFrame:
    return sets.filter(F.col("split") == "train")


def test_rows(sets: DataFrame) -> DataFrame:
    return sets.filter(F.col("split") == "test")


# ------------------------------------------------------------------ feature reports

def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every training column: numeric, category or excluded."""
    return features.infer_column_roles(train_rows(training_rows(spark, data_dir)))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each text training column, and whether it holds NULLs."""
    return features.approx_column_cardinality(train_rows(training_rows(spark, data_dir)))


def _imputed(sets: DataFrame, strategy: str = "mean") -> DataFrame:
    return features.impute_numeric(train_rows(sets), sets, NUMS, strategy)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and mileage with NULLs filled by the truncated training mean."""
    sets = training_sets(spark, data_dir)
    return _imputed(sets).select("id", "split", "year", "kilometers")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and mileage with NULLs filled by an approximate training median."""
    sets = training_sets(spark, data_dir)
    return _imputed(sets, "median").select("id", "split", "year", "kilometers")


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category columns with NULL replaced by 'Unknown'."""
    sets = training_rows(spark, data_dir)
    return features.fill_categories(sets.select("id", "split", *CATS), CATS)


def _powered(sets: DataFrame) -> DataFrame:
    return features.power_features(_imputed(sets))


def power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares and cubes of imputed mileage and year."""
    sets = training_sets(spark, data_dir)
    return _powered(sets).select("id", *features.power_names())


def _scaled(sets: DataFrame, kind: str) -> DataFrame:
    p = _powered(sets)
    return features.scale(train_rows(p), p, SCALED, kind)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric block standardized with training mean and sample deviation."""
    return _scaled(training_sets(spark, data_dir), "standard").select("id", *SCALED)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric block rescaled to the training range."""
    return _scaled(training_sets(spark, data_dir), "minmax").select("id", *SCALED)


def scale_maxabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric block divided by the largest absolute training value."""
    return _scaled(training_sets(spark, data_dir), "maxabs").select("id", *SCALED)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes by training frequency, one shared code for unseen and NULL."""
    sets = training_sets(spark, data_dir)
    out = features.encode_labels(train_rows(sets), sets, CATS)
    return out.select("id", *[f"{c}_index" for c in CATS])


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and category column: indicator width and the hot slot (NULL for unseen)."""
    sets = training_sets(spark, data_dir)
    out = features.encode_one_hot(train_rows(sets), sets, CATS)
    arrays = out.select("id", *[vector_to_array(F.col(f"{c}_onehot")).alias(c) for c in CATS])
    long = arrays.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in CATS])).alias("e"))
    pos = F.array_position(F.col("e.v"), 1.0)
    return long.select("id", F.col("e.feature").alias("feature"), F.size("e.v").cast("int").alias("width"),
                       F.when(pos > 0, pos - 1).cast("int").alias("hot"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numerics and category codes of each row joined into one feature array."""
    sets = training_sets(spark, data_dir)
    scaled = _scaled(sets, "standard")
    coded = features.encode_labels(train_rows(scaled), scaled, CATS)
    out = features.assemble_features(coded, SCALED, [f"{c}_index" for c in CATS])
    return features.features_array(out).select("id", "features")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training and test row as its model feature array (fitted on train only)."""
    sets = training_sets(spark, data_dir)
    return features.preprocess(train_rows(sets), sets)


# ------------------------------------------------------------------ models

def feature_table(spark: SparkSession, sets: DataFrame, root: str, label: str = "price"):
    """Fit preprocessing on train rows, write every row's features once; returns (model, scan)."""
    prep = features.fit_preprocessing(train_rows(sets), label=label)
    path = f"{root}/features"
    out = prep.transform(sets).select("id", "split", F.col(label).cast("double").alias(label), "features")
    write_table(out, path, partition_by=("split",))
    return prep, read_table(spark, path)


def spread_rows(rows: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in partitions of about ``per_task`` rows at most, however large the table is.

    Feature files are small for the memory that their rows take, so a scan would give
    each task more rows as the table grows.  Fewer rows than that stay as they are.
    """
    count = rows.count()
    if count <= per_task:
        return rows
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // per_task)), "id")


def fit_and_predict(spark: SparkSession, data_dir: str, make: Callable, label: str = "price") -> DataFrame:
    """Fit one regressor on the train rows' features and predict every test row."""
    root = new_run_dir(spark, "fit")
    sets = training_sets(spark, data_dir, root)
    _, feats = feature_table(spark, sets, root, label)
    model = make(label=label).fit(spread_rows(train_rows(feats)))
    preds = model.transform(test_rows(feats))
    return preds.select("id", F.col(label).alias("price"), F.col("prediction").cast("double").alias("prediction"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest price predictions for the test rows."""
    return fit_and_predict(spark, data_dir, models.random_forest)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree price predictions for the test rows."""
    return fit_and_predict(spark, data_dir, models.boosted_trees)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear price predictions for the test rows."""
    return fit_and_predict(spark, data_dir, models.elastic_net)


def fit_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeper boosted-tree price predictions for the test rows."""
    return fit_and_predict(spark, data_dir, models.deep_boosting)


def next_version(versions: DataFrame, family: str) -> int:
    """One past the family's highest registered version (1 for a new family)."""
    top = versions.filter(F.col("family") == family).agg(F.max("version")).first()[0]
    return int(top or 0) + 1


def train_models(spark: SparkSession, sets: DataFrame, versions: DataFrame, root: str,
                 specs: dict[str, Callable] | None = None, family: str = presets.MODEL_FAMILY,
                 label: str = "price", fitted: dict | None = None) -> tuple[DataFrame, list[dict]]:
    """Fit the shared preprocessing and each candidate; save each as one pipeline.

    Returns the run list (family, version, model_name, run_id, path) and
    the models that failed, which are skipped.  Versions continue the
    family's history in model order; run ids are fresh UUIDs.  When
    ``fitted`` is given, the fitted pipelines are also put there by run
    id, so the same run can score without loading them back.
    """
    specs = specs or models.CANDIDATES
    prep, feats = feature_table(spark, sets, root, label)
    train = spread_rows(train_rows(feats))
    version = next_version(versions, family)
    runs, skipped = [], []
    for name, make in specs.items():
        run_id = uuid.uuid4().hex
        path = f"{root}/models/{run_id}"
        try:
            whole = models.with_model(prep, make(label=label).fit(train))
            whole.write().save(path)
        except Exception as error:
            skipped.append({"model_name": name, "error": f"{type(error).__name__}: {error}"})
            continue
        runs.append((family, version, name, run_id, path))
        if fitted is not None:
            fitted[run_id] = whole
        version += 1
    run_list = spark.createDataFrame(runs, RUN_SCHEMA)
    write_report(run_list, f"{root}/runs")
    if skipped:
        write_report(spark.createDataFrame(skipped, "model_name string, error string"), f"{root}/skipped")
    history = versions.select(*RUN_SCHEMA.fieldNames(), "created_at").unionByName(
        run_list.withColumn("created_at", F.current_timestamp()))
    write_table(history, f"{root}/model_versions")
    return run_list, skipped


def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register one new version per candidate model of the family."""
    root = new_run_dir(spark, "training")
    sets = training_sets(spark, data_dir, root)
    runs, _ = train_models(spark, sets, table(spark, data_dir, "model_versions"), root)
    return runs


def score_models(spark: SparkSession, runs: DataFrame, rows: DataFrame, label: str = "price",
                 fitted: dict | None = None) -> DataFrame:
    """Predictions of every model in ``runs`` on ``rows``: fitted in this run, or loaded once from its path."""
    out = None
    fitted = fitted or {}
    for r in runs.collect():
        model = fitted.get(r["run_id"])
        if model is None:
            model = PipelineModel.load(r["path"])
        scored = models.score_batch(model, rows).select(
            F.lit(r["family"]).alias("family"), F.lit(r["model_name"]).alias("model_name"),
            F.lit(r["run_id"]).alias("run_id"), F.lit(r["version"]).alias("version"),
            "id", F.col(label).cast("double").alias("price"), "prediction")
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        raise ValueError("no fitted model to score with")
    return out


def score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of every freshly trained model, saved as a table."""
    root = new_run_dir(spark, "training")
    sets = training_sets(spark, data_dir, root)
    runs, _ = train_models(spark, sets, table(spark, data_dir, "model_versions"), root)
    preds = score_models(spark, runs, test_rows(sets))
    write_table(preds, f"{root}/predictions")
    return read_table(spark, f"{root}/predictions").select("family", "model_name", "id", "price", "prediction")


def evaluate_runs(spark: SparkSession, runs: DataFrame, sets: DataFrame, run_metrics: DataFrame,
                  root: str, fitted: dict | None = None) -> DataFrame:
    """Score the test split with each run, log seven metrics per run and pick the candidate.

    Appends the new metric rows to a copy of the run metrics under
    ``root``, writes the candidate as JSON lines and returns it.
    """
    preds = score_models(spark, runs, test_rows(sets), fitted=fitted)
    write_table(preds, f"{root}/predictions")
    preds = read_table(spark, f"{root}/predictions")
    by = ["family", "model_name", "run_id", "version"]
    metrics = evaluate.evaluate_models(preds, by)
    logged = evaluate.metrics_to_long(metrics).withColumn("logged_at", F.current_timestamp())
    write_table(run_metrics.select("run_id", "metric", "value", "logged_at").unionByName(logged), f"{root}/run_metrics")
    best = evaluate.select_best_model(metrics, by=["family"], metric="mae", order="version")
    cand = best.join(runs.select("run_id", "path"), "run_id").select(
        "family", "model_name", "run_id", F.col("version").cast("int").alias("version"), "path", "mae", "r2")
    write_report(cand, f"{root}/candidate")
    return spark.read.schema(cand.schema).json(f"{root}/candidate")


def evaluate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score the test split, log metrics and choose the lowest-MAE candidate."""
    root = new_run_dir(spark, "training")
    sets = training_sets(spark, data_dir, root)
    fitted: dict = {}
    runs, _ = train_models(spark, sets, table(spark, data_dir, "model_versions"), root, fitted=fitted)
    return evaluate_runs(spark, runs, sets, table(spark, data_dir, "run_metrics"), root, fitted)


def daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily chain: sets, preprocessing, models, metrics, candidate and promotion.

    Returns one row per family with the candidate, its metrics, the
    decision and the Production version after the run.
    """
    root = new_run_dir(spark, "training")
    sets = training_sets(spark, data_dir, root)
    fitted: dict = {}
    runs, _ = train_models(spark, sets, table(spark, data_dir, "model_versions"), root, fitted=fitted)
    cand = evaluate_runs(spark, runs, sets, table(spark, data_dir, "run_metrics"), root, fitted)
    versions = read_table(spark, f"{root}/model_versions")
    metrics = read_table(spark, f"{root}/run_metrics")
    aliases = table(spark, data_dir, "model_aliases")
    staged = promotion.stage_candidates(aliases, cand.select("family", "version"))
    write_table(staged, f"{root}/aliases_staged")
    staged = read_table(spark, f"{root}/aliases_staged")
    cands = cand.select("family", "version", "model_name", "run_id", "path",
                        F.col("mae").alias("eval_mae"), F.col("r2").alias("eval_r2"))
    decision = promotion.promotion_decision(cands, staged, versions, metrics)
    write_report(decision, f"{root}/decision")
    new_aliases = promotion.apply_promotion(staged, decision)
    write_table(new_aliases, f"{root}/model_aliases")
    prod = read_table(spark, f"{root}/model_aliases").filter(F.col("alias") == presets.PRODUCTION) \
        .select("family", F.col("version").alias("production_version"))
    return (cand.join(decision.select("family", "incumbent_version", "promote"), "family", "left")
            .join(prod, "family", "left"))



# ---------------------------------------------------------------- reference SQL

_T = TRAINING_ROWS_SQL
_IMPUTED = f"""SELECT t.* REPLACE (coalesce(t.year, CAST(trunc(m.my) AS INTEGER)) AS year,
                                 coalesce(t.kilometers, CAST(trunc(m.mk) AS BIGINT)) AS kilometers)
    FROM ({_T}) t CROSS JOIN (SELECT avg(year) AS my, avg(kilometers) AS mk FROM ({_T}) WHERE split = 'train') m"""
_POWERED = f"""SELECT *, pow(CAST(kilometers AS DOUBLE), 2) AS kilometers_exp_2, pow(CAST(year AS DOUBLE), 2) AS year_exp_2,
    pow(CAST(kilometers AS DOUBLE), 3) AS kilometers_exp_3, pow(CAST(year AS DOUBLE), 3) AS year_exp_3
    FROM ({_IMPUTED})"""


def _scaled_sql(kind: str) -> str:
    stats = ", ".join(f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_sd, min({c}) AS {c}_min, max({c}) AS {c}_max, "
                      f"max(abs({c})) AS {c}_abs" for c in SCALED)
    if kind == "standard":
        expr = "CASE WHEN s.{c}_sd = 0 THEN 0.0 ELSE (p.{c} - s.{c}_mean) / s.{c}_sd END"
    elif kind == "minmax":
        expr = "CASE WHEN s.{c}_max = s.{c}_min THEN 0.5 ELSE (p.{c} - s.{c}_min) / (s.{c}_max - s.{c}_min) END"
    else:
        expr = "CASE WHEN s.{c}_abs = 0 THEN 0.0 ELSE p.{c} / s.{c}_abs END"
    cols = ", ".join(f"CAST({expr.format(c=c)} AS DOUBLE) AS {c}" for c in SCALED)
    return (f"SELECT p.id, {cols} FROM ({_POWERED}) p CROSS JOIN "
            f"(SELECT {stats} FROM ({_POWERED}) WHERE split = 'train') s")


def _labels_sql() -> str:
    ranked = " UNION ALL ".join(
        f"SELECT '{c}' AS col, v, row_number() OVER (ORDER BY n DESC, v ASC) - 1 AS idx, count(*) OVER () AS width "
        f"FROM (SELECT {c} AS v, count(*) AS n FROM ({_T}) WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c})"
        for c in CATS)
    return ranked


_LABELS = _labels_sql()


def _filled_labels_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS col, v, row_number() OVER (ORDER BY n DESC, v ASC) - 1 AS idx, count(*) OVER () AS width "
        f"FROM (SELECT coalesce({c}, 'Unknown') AS v, count(*) AS n FROM ({_T}) WHERE split = 'train' GROUP BY 1)"
        for c in CATS)


def _features_sql(filled: bool) -> str:
    labels = _filled_labels_sql() if filled else _LABELS
    widths = f"SELECT col, max(width) AS width FROM ({labels}) GROUP BY col"
    value = "coalesce(t.{c}, 'Unknown')" if filled else "t.{c}"
    codes = ", ".join(
        f"CAST(coalesce(l_{c}.idx, (SELECT width FROM ({widths}) WHERE col = '{c}'), 0) AS DOUBLE)" for c in CATS)
    joins = " ".join(f"LEFT JOIN (SELECT v, idx FROM ({labels}) WHERE col = '{c}') l_{c} ON l_{c}.v = {value.format(c=c)}"
                     for c in CATS)
    scaled = ", ".join(f"s.{c}" for c in SCALED)
    return (f"SELECT t.id, t.split, list_value({scaled}, {codes}) AS features FROM ({_T}) t "
            f"JOIN ({_scaled_sql('standard')}) s ON s.id = t.id {joins}")
_WIDTHS = f"SELECT col, max(width) AS width FROM ({_LABELS}) GROUP BY col"
_TEXT_TRAINING = ("brand", "name_car", "origin", "type_car", "gear", "engine", "color", "interior_color",
                  "seats", "doors", "transmission")

REFERENCE_SQL = {
    "assemble_features": f"SELECT id, features FROM ({_features_sql(False)})",
    "preprocess": _features_sql(True),
    "impute_numeric": f"SELECT id, split, year, kilometers FROM ({_IMPUTED})",
    "fill_categories": "SELECT id, split, " + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CATS)
                       + f" FROM ({_T})",
    "power_features": f"SELECT id, kilometers_exp_2, year_exp_2, kilometers_exp_3, year_exp_3 FROM ({_POWERED})",
    "scale_standard": _scaled_sql("standard"),
    "scale_minmax": _scaled_sql("minmax"),
    "scale_maxabs": _scaled_sql("maxabs"),
    "encode_labels": "SELECT t.id, " + ", ".join(
        f"CAST(coalesce(l_{c}.idx, (SELECT width FROM ({_WIDTHS}) WHERE col = '{c}'), 0) AS DOUBLE) AS {c}_index"
        for c in CATS) + f" FROM ({_T}) t " + " ".join(
        f"LEFT JOIN (SELECT v, idx FROM ({_LABELS}) WHERE col = '{c}') l_{c} ON l_{c}.v = t.{c}" for c in CATS),
    "encode_one_hot": " UNION ALL ".join(
        f"""SELECT t.id, '{c}' AS feature, CAST(coalesce((SELECT width FROM ({_WIDTHS}) WHERE col = '{c}'), 0) AS INTEGER) AS width,
            CAST(l.idx AS INTEGER) AS hot FROM ({_T}) t
            LEFT JOIN (SELECT v, idx FROM ({_LABELS}) WHERE col = '{c}') l ON l.v = t.{c}""" for c in CATS),
    "infer_column_roles": " UNION ALL ".join(
        [f"SELECT '{c}' AS column, 'numeric' AS role, CAST(NULL AS BIGINT) AS distinct_values" for c in ("year", "kilometers")]
        + [f"""SELECT '{c}' AS column,
               CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 30
                    THEN 'category' ELSE 'excluded' END AS role,
               count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values
               FROM ({_T}) WHERE split = 'train'""" for c in _TEXT_TRAINING]),
}
