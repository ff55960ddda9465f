"""Reports and decisions over the model run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from autolot.plans.tables import table
from autolot.sources.files import read_table, write_report, write_table
from autolot.workspace import new_run_dir


def _history(spark: SparkSession, data_dir: str):
    return (table(spark, data_dir, "model_versions"), table(spark, data_dir, "run_metrics"),
            table(spark, data_dir, "model_aliases"))


# ---------------------------------------------------------------- reference SQL

_LATEST = """SELECT run_id, metric, value FROM (
    SELECT run_id, metric, value,
           row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, value DESC) AS rn
    FROM run_metrics) WHERE rn = 1"""
_ALL = ("eval_mae", "eval_r2", "eval_rmse", "eval_mse", "eval_mape", "eval_accuracy_within_5_percent",
        "eval_accuracy_within_10_percent")
_WIDE = ("SELECT run_id, " + ", ".join(f"max(CASE WHEN metric = '{m}' THEN value END) AS {m}" for m in _ALL)
         + f" FROM ({_LATEST}) GROUP BY run_id")
_CANDIDATES = f"""SELECT family, version, run_id, eval_mae, eval_r2 FROM (
    SELECT v.family, v.version, v.run_id, w.eval_mae, w.eval_r2,
           row_number() OVER (PARTITION BY v.family ORDER BY w.eval_mae, v.version) AS rn
    FROM model_versions v JOIN ({_WIDE}) w USING (run_id)
    JOIN (SELECT v2.family, max(CAST(v2.created_at AS DATE)) AS d FROM model_versions v2
          JOIN ({_WIDE}) w2 USING (run_id) WHERE w2.eval_mae IS NOT NULL GROUP BY v2.family) last
      ON last.family = v.family AND CAST(v.created_at AS DATE) = last.d
    WHERE w.eval_mae IS NOT NULL) WHERE rn = 1"""
_DECISION = f"""SELECT c.family, c.version AS candidate_version, i.incumbent_version,
    CASE WHEN i.incumbent_version IS NULL THEN true
         ELSE coalesce(c.eval_mae < i.eval_mae AND c.eval_r2 > i.eval_r2, false) END AS promote
    FROM ({_CANDIDATES}) c LEFT JOIN (
        SELECT a.family, a.version AS incumbent_version, w.eval_mae, w.eval_r2 FROM model_aliases a
        LEFT JOIN model_versions v ON v.family = a.family AND v.version = a.version
        LEFT JOIN ({_WIDE}) w ON w.run_id = v.run_id WHERE a.alias = 'Production') i USING (family)"""

REFERENCE_SQL = {
}
