"""Metrics, model choice, comparison and promotion."""

from __future__ import annotations

import datetime as dt

import pytest

from autolot.operators import evaluate


def test_seven_metrics_of_a_hand_case(spark):
    preds = spark.createDataFrame([("m", 100.0, 105.0), ("m", 200.0, 180.0), ("m", 300.0, 300.0), ("m", 400.0, 480.0)],
                                  "model_name string, price double, prediction double")
    r = evaluate.evaluate_models(preds).first()
    assert r["mae"] == pytest.approx(26.25)
    assert r["mse"] == pytest.approx(1706.25)
    assert r["rmse"] == pytest.approx(41.3068, abs=1e-4)
    assert r["r2"] == pytest.approx(0.8635, abs=1e-4)
    assert r["mape"] == pytest.approx(8.75)
    assert (r["accuracy_within_5_percent"], r["accuracy_within_10_percent"]) == (0.5, 0.75)


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    rows = [("m", float(i), float(i) * 1.1 + (i % 3)) for i in range(1, 200)]
    preds = spark.createDataFrame(rows, "model_name string, price double, prediction double")
    r = evaluate.evaluate_models(preds).first()
    for name in ("rmse", "mae", "r2", "mse"):
        ev = RegressionEvaluator(labelCol="price", predictionCol="prediction", metricName=name)
        assert r[name] == pytest.approx(ev.evaluate(preds), rel=1e-9)


def test_zero_and_constant_labels(spark):
    preds = spark.createDataFrame([("m", 0.0, 1.0), ("m", 0.0, 0.0)], "model_name string, price double, prediction double")
    r = evaluate.evaluate_models(preds).first()
    assert r["mape"] is None and r["r2"] is None and r["accuracy_within_5_percent"] == 0.0


def test_best_model_lowest_mae_ties_to_first_version(spark):
    m = spark.createDataFrame([("a", 2, 1.0), ("b", 1, 1.0), ("c", 3, None)], "model_name string, version int, mae double")
    assert evaluate.select_best_model(m).first()["model_name"] == "b"
    with pytest.raises(ValueError):
        evaluate.select_best_model(m.limit(0))


def test_identical_challenger_passes_and_speed_margin(spark):
    rows = [(m, str(i), float(i), float(i) * 1.01) for m in ("x", "y") for i in range(1, 50)]
    preds = spark.createDataFrame(rows, "model_name string, id string, price double, prediction double")
    cmp = evaluate.compare_predictions(preds)
    assert all(r["passed"] for r in cmp.collect())
    timings = spark.createDataFrame([("x", 1.05), ("y", 1.0)], "model_name string, seconds double")
    got = {(r["incumbent"], r["challenger"]): r["faster"] for r in evaluate.compare_models(cmp, timings).collect()}
    assert got[("x", "y")] is False
    timings = spark.createDataFrame([("x", 1.2), ("y", 1.0)], "model_name string, seconds double")
    got = {(r["incumbent"], r["challenger"]): r["faster"] for r in evaluate.compare_models(cmp, timings).collect()}
    assert got[("x", "y")] is True


def history(spark, with_production=True, cand_mae=1.0, cand_r2=0.9):
    t0, t1 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 10)
    versions = spark.createDataFrame([("f", 1, "rf", "r1", "p1", t0), ("f", 2, "rf", "r2", "p2", t1),
                                      ("f", 3, "lin", "r3", "p3", t1)],
                                     "family string, version int, model_name string, run_id string, path string, created_at timestamp")
    metrics = spark.createDataFrame([
        ("r1", "eval_mae", 2.0, t0), ("r1", "eval_r2", 0.8, t0),
        ("r2", "eval_mae", 5.0, t1), ("r2", "eval_mae", cand_mae, t1 + dt.timedelta(hours=1)),
        ("r2", "eval_r2", cand_r2, t1), ("r3", "eval_mae", 3.0, t1), ("r3", "eval_r2", 0.95, t1),
    ], "run_id string, metric string, value double, logged_at timestamp")
    aliases = [("f", "Production", 1)] if with_production else []
    aliases = spark.createDataFrame(aliases + [("f", "Staging", 1)], "family string, alias string, version int")
    return versions, metrics, aliases
