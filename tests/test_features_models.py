"""Fitted feature steps and the regressors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from autolot.operators import features
from autolot.plans import training


def test_mean_imputation_truncates_in_integer_columns(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (4, 4.0), (8, 8.0), (None, None)], "i int, d double")
    filled = features.impute_numeric(df, df, ["i", "d"]).filter(F.col("d") == 3.75).first()
    assert (filled["i"], filled["d"]) == (3, 3.75)


def test_scalers_fitted_on_one_two_three(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    one = spark.createDataFrame([(1.0,)], "x double")
    assert features.scale_standard(df, one, ["x"]).first()["x"] == pytest.approx(-1.0)
    assert features.scale_minmax(df, one, ["x"]).first()["x"] == pytest.approx(0.0)
    assert features.scale_maxabs(df, one, ["x"]).first()["x"] == pytest.approx(1 / 3)


def test_constant_columns(spark):
    df = spark.createDataFrame([(2.0, 0.0), (2.0, 0.0)], "c double, z double")
    assert features.scale_standard(df, df, ["c"]).first()["c"] == 0.0
    assert features.scale_minmax(df, df, ["c"]).first()["c"] == 0.5
    assert features.scale_maxabs(df, df, ["z"]).first()["z"] == 0.0


def test_label_codes_by_frequency_then_code_point(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    apply = spark.createDataFrame([(1, "c"), (2, "a"), (3, "b"), (4, "z"), (5, None)], "n int, v string")
    out = features.encode_labels(train, apply, ["v"]).orderBy("n").collect()
    assert [r["v_index"] for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_one_hot_has_one_slot_per_label_and_zeros_for_unseen(spark):
    from pyspark.ml.functions import vector_to_array
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    apply = spark.createDataFrame([(1, "c"), (2, "z")], "n int, v string")
    out = features.encode_one_hot(train, apply, ["v"]).select("n", vector_to_array("v_onehot").alias("a"))
    got = {r["n"]: r["a"] for r in out.collect()}
    assert got == {1: [1.0, 0.0, 0.0], 2: [0.0, 0.0, 0.0]}


def test_roles_count_null_as_a_value(spark):
    rows = [(str(i % 30) if i % 31 else None, "x", 1, 5.0) for i in range(100)]
    df = spark.createDataFrame(rows, "many string, one string, n int, price double")
    roles = {r["column"]: (r["role"], r["distinct_values"]) for r in features.infer_column_roles(df).collect()}
    assert roles == {"many": ("excluded", 31), "one": ("category", 1), "n": ("numeric", None)}


def test_unknown_scaler_or_encoder_raises():
    roles = features.Roles(("year",), ("brand",))
    with pytest.raises(ValueError):
        features.preprocessing_stages(roles, scaler_kind="robust")
    with pytest.raises(ValueError):
        features.preprocessing_stages(roles, encoder="target")


@pytest.fixture(scope="module")
def fitted(spark, tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fit"))
    sets = training.training_sets(spark, tiny, root)
    prep, feats = training.feature_table(spark, sets, root)
    return sets, prep, feats, root


def test_cardinality_estimate_within_five_percent_of_exact(spark):
    rows = [(f"v{i % 3000}", f"w{i % 40}" if i % 7 else None, "same") for i in range(20000)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {r["column"]: r for r in features.approx_column_cardinality(df).collect()}
    exact = {"a": 3000, "b": 40, "c": 1}
    for col, n in exact.items():
        assert abs(got[col]["approx_distinct"] - n) <= 0.05 * n
    assert (got["a"]["has_null"], got["b"]["has_null"]) == (False, True)


def test_approximate_median_fill_is_a_present_value_near_the_median_rank(spark):
    values = [v * v % 1009 for v in range(1, 3001)]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(values)] + [(-1, None)], "n int, y int")
    filled = features.impute_numeric(df, df, ["y"], "median").filter("n = -1").first()["y"]
    ordered = sorted(values)
    assert filled in set(values)
    first, last = ordered.index(filled), len(ordered) - 1 - ordered[::-1].index(filled)
    median_rank = (len(ordered) - 1) / 2
    distance = 0 if first <= median_rank <= last else min(abs(first - median_rank), abs(last - median_rank))
    assert distance <= 0.001 * len(ordered) + 1


def test_candidate_has_lowest_mae_and_matches_the_formulas(spark, fitted, tiny):
    sets, _, _, root = fitted
    run_root = f"{root}/evaluation"
    models_by_run: dict = {}
    runs, _ = training.train_models(spark, sets, training.table(spark, tiny, "model_versions"), run_root,
                                    fitted=models_by_run)
    cand = training.evaluate_runs(spark, runs, sets, training.table(spark, tiny, "run_metrics"), run_root,
                                  models_by_run).first()
    preds = spark.read.parquet(f"{run_root}/predictions").collect()
    by_model: dict = {}
    for r in preds:
        by_model.setdefault(r["run_id"], []).append((r["price"], r["prediction"]))
    mae = {k: sum(abs(y - p) for y, p in v) / len(v) for k, v in by_model.items()}
    assert cand["mae"] == pytest.approx(min(mae.values()), rel=1e-9)
    assert mae[cand["run_id"]] == pytest.approx(cand["mae"], rel=1e-9)
    ys = [y for y, _ in by_model[cand["run_id"]]]
    mean = sum(ys) / len(ys)
    sse = sum((y - p) ** 2 for y, p in by_model[cand["run_id"]])
    sst = sum((y - mean) ** 2 for y in ys)
    assert cand["r2"] == pytest.approx(1 - sse / sst, rel=1e-9)
    logged = spark.read.parquet(f"{run_root}/run_metrics").filter(F.col("run_id") == cand["run_id"]).count()
    assert logged == 7


def test_tasks_hold_no_more_training_rows_as_the_table_grows(spark):
    rows = spark.range(0, 40_000, 1, 1).withColumnRenamed("id", "n").selectExpr("cast(n as string) AS id", "n")
    spread = training.spread_rows(rows, per_task=1000)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 40_000 and max(r["count"] for r in sizes) < 2000
    assert spread.agg(F.sum("n")).first()[0] == sum(range(40_000))
    assert training.spread_rows(rows, per_task=40_000) is rows
