"""Evaluation metrics as grouped aggregations.

``y`` is the label, ``p`` the prediction and ``e = y - p``.  Every metric
takes grouping columns (``by``), so one pass over the predictions of all
models gives every model's metrics.  R-squared uses ``var_pop`` (a stable
one-pass central moment) rather than sums of squares, which would lose
all precision for prices around 1e9.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot import presets


def _e(label: str, prediction: str) -> Column:
    return F.col(label).cast("double") - F.col(prediction).cast("double")


def rmse_expr(label: str = "price", prediction: str = "prediction") -> Column:
    e = _e(label, prediction)
    return F.sqrt(F.avg(e * e))


def mae_expr(label: str = "price", prediction: str = "prediction") -> Column:
    return F.avg(F.abs(_e(label, prediction)))


def mse_expr(label: str = "price", prediction: str = "prediction") -> Column:
    e = _e(label, prediction)
    return F.avg(e * e)


def r2_expr(label: str = "price", prediction: str = "prediction") -> Column:
    """1 - SSE / SST; NULL when every label is equal; may be negative."""
    e = _e(label, prediction)
    return F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(F.col(label).cast("double")))


def mape_expr(label: str = "price", prediction: str = "prediction") -> Column:
    """100 x mean |e / y| over rows with y != 0 (NULL when none)."""
    y = F.col(label).cast("double")
    return F.lit(100.0) * F.avg(F.when(y != 0, F.abs(F.try_divide(_e(label, prediction), y))))


def within_expr(tolerance: float, label: str = "price", prediction: str = "prediction") -> Column:
    """Fraction of rows with |e| / |y| <= tolerance; y = 0 is a miss."""
    y = F.col(label).cast("double")
    hit = (y != 0) & (F.try_divide(F.abs(_e(label, prediction)), F.abs(y)) <= tolerance)
    return F.avg(F.when(hit, 1.0).otherwise(0.0))


def _agg(preds: DataFrame, by: Sequence[str], **named: Column) -> DataFrame:
    return preds.groupBy(*by).agg(*[c.alias(n) for n, c in named.items()])


def metric_rmse(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
                prediction: str = "prediction") -> DataFrame:
    """Root mean squared error per group."""
    return _agg(preds, by, rmse=rmse_expr(label, prediction))


def metric_mae(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
               prediction: str = "prediction") -> DataFrame:
    """Mean absolute error per group."""
    return _agg(preds, by, mae=mae_expr(label, prediction))


def metric_r2(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
              prediction: str = "prediction") -> DataFrame:
    """Coefficient of determination per group."""
    return _agg(preds, by, r2=r2_expr(label, prediction))


def metric_mse(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
               prediction: str = "prediction") -> DataFrame:
    """Mean squared error per group."""
    return _agg(preds, by, mse=mse_expr(label, prediction))


def metric_mape(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
                prediction: str = "prediction") -> DataFrame:
    """Mean absolute percentage error per group, as a percentage."""
    return _agg(preds, by, mape=mape_expr(label, prediction))


def metric_within(preds: DataFrame, by: Sequence[str] = ("model_name",), tolerances: Sequence[float] = (0.05, 0.1),
                  label: str = "price", prediction: str = "prediction") -> DataFrame:
    """Fractions of rows within each relative tolerance, as ``within_<percent>``."""
    return _agg(preds, by, **{f"within_{round(t * 100)}": within_expr(t, label, prediction) for t in tolerances})


def metric_columns(label: str = "price", prediction: str = "prediction") -> dict[str, Column]:
    """The seven evaluation metrics, in logging order."""
    return {
        "rmse": rmse_expr(label, prediction),
        "mae": mae_expr(label, prediction),
        "r2": r2_expr(label, prediction),
        "mse": mse_expr(label, prediction),
        "mape": mape_expr(label, prediction),
        "accuracy_within_5_percent": within_expr(0.05, label, prediction),
        "accuracy_within_10_percent": within_expr(0.10, label, prediction),
    }


def evaluate_models(preds: DataFrame, by: Sequence[str] = ("model_name",), label: str = "price",
                    prediction: str = "prediction") -> DataFrame:
    """All seven metrics for every group in one aggregation; a group with no rows gives no row."""
    return _agg(preds, by, **metric_columns(label, prediction))


def metrics_to_long(metrics: DataFrame, run_col: str = "run_id",
                    names: Sequence[str] = presets.METRIC_NAMES, prefix: str = presets.METRIC_PREFIX) -> DataFrame:
    """One (run, 'eval_<metric>', value) row per metric; NULL metrics keep a NULL value."""
    long = metrics.select(F.col(run_col).alias("run_id"), *[F.col(n).cast("double").alias(prefix + n) for n in names])
    return long.unpivot(["run_id"], [prefix + n for n in names], "metric", "value")


def select_best_model(metrics: DataFrame, by: Sequence[str] = (), metric: str = "mae",
                      order: str = "version") -> DataFrame:
    """The row with the lowest ``metric`` per group (NULL last), ties to the lowest ``order``.

    No rows at all is an error: there is nothing to choose.
    """
    if metrics.isEmpty():
        raise ValueError("no evaluated models to choose from")
    w = Window.partitionBy(*by).orderBy(F.col(metric).asc_nulls_last(), F.col(order).asc_nulls_last())
    return metrics.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def compare_predictions(preds: DataFrame, key: str = "id", model_col: str = "model_name",
                        label: str = "price", prediction: str = "prediction",
                        models: Sequence[str] | None = None) -> DataFrame:
    """For every ordered pair of models: does the challenger do no worse than the incumbent?

    Both are measured on the rows both predicted.  The predictions are
    pivoted to one row per key with a column per model, and every pair's
    MSE, RMSE, MAE, MAPE and R-squared come from a single aggregation, so
    no pairs of rows are ever formed.  Ties pass; a NULL metric fails.
    """
    if models is None:
        models = [r[0] for r in preds.select(model_col).distinct().orderBy(model_col).collect()]
    models = list(models)
    wide = preds.groupBy(key).pivot(model_col, models).agg(
        F.first(F.col(prediction).cast("double")).alias("p"), F.first(F.col(label).cast("double")).alias("y"))
    if len(models) == 1:
        wide = wide.withColumnsRenamed({"p": f"{models[0]}_p", "y": f"{models[0]}_y"})
    y = F.coalesce(*[F.col(f"`{m}_y`") for m in models])
    names = ("mse", "rmse", "mae", "mape", "r2")
    aggs, pairs = [], []
    for i, inc in enumerate(models):
        for j, ch in enumerate(models):
            if i == j:
                continue
            both = F.col(f"`{inc}_p`").isNotNull() & F.col(f"`{ch}_p`").isNotNull()
            for who, m in (("i", inc), ("c", ch)):
                yy = F.when(both, y)
                e = yy - F.when(both, F.col(f"`{m}_p`"))
                aggs += [
                    F.avg(e * e).alias(f"{i}_{j}_{who}_mse"),
                    F.sqrt(F.avg(e * e)).alias(f"{i}_{j}_{who}_rmse"),
                    F.avg(F.abs(e)).alias(f"{i}_{j}_{who}_mae"),
                    (F.lit(100.0) * F.avg(F.when(yy != 0, F.abs(F.try_divide(e, yy))))).alias(f"{i}_{j}_{who}_mape"),
                    (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(yy))).alias(f"{i}_{j}_{who}_r2"),
                ]
            pairs.append((i, j, inc, ch))
    row = wide.agg(*aggs)
    entries = []
    for i, j, inc, ch in pairs:
        ok = [F.col(f"{i}_{j}_c_{n}") <= F.col(f"{i}_{j}_i_{n}") for n in names[:4]]
        ok.append(F.col(f"{i}_{j}_c_r2") >= F.col(f"{i}_{j}_i_r2"))
        passed = ok[0]
        for o in ok[1:]:
            passed = passed & o
        entries.append(F.struct(F.lit(inc).alias("incumbent"), F.lit(ch).alias("challenger"),
                                F.coalesce(passed, F.lit(False)).alias("passed")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def compare_models(comparison: DataFrame, timings: DataFrame, margin: float = 0.1) -> DataFrame:
    """Add the speed check: the incumbent must take over (1 + margin) times the challenger's time.

    ``timings`` has (model_name, seconds).  ``passed`` is the metric check
    and the speed check together.
    """
    t_inc = timings.select(F.col("model_name").alias("incumbent"), F.col("seconds").alias("_ti"))
    t_ch = timings.select(F.col("model_name").alias("challenger"), F.col("seconds").alias("_tc"))
    j = comparison.join(t_inc, "incumbent", "left").join(t_ch, "challenger", "left")
    faster = F.coalesce(F.col("_ti") > F.col("_tc") * (1.0 + margin), F.lit(False))
    return j.select("incumbent", "challenger", F.col("passed").alias("metrics_ok"), faster.alias("faster"),
                    (F.col("passed") & faster).alias("passed"))
