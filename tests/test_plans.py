"""Physical plans: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from autolot.operators import clean, evaluate, prepare, snapshot
from autolot.plans import cleaning
from autolot.schemas import LISTING_SCHEMA
from autolot.sources import files


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_outlier_bounds_are_pushed_into_the_warehouse_scan(spark, tiny, tmp_path):
    files.write_table(cleaning.warehouse(spark, tiny), str(tmp_path / "wh"))
    wh = files.read_table(spark, str(tmp_path / "wh"))
    plan = plan_of(prepare.filter_outliers(wh).select("id", "price"))
    for bound in ("LessThan(price,100000000000)", "LessThan(kilometers,500000)",
                  "GreaterThanOrEqual(year,2010)", "LessThanOrEqual(seats,7)"):
        assert bound in plan


def test_merge_neither_sorts_whole_rows_nor_gathers_keys_in_few_tasks(spark):
    state = spark.range(20).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA])
    cards = state.select("id", "href", "price", "updated_at")
    plan = plan_of(snapshot.merge_snapshot(state, cards, "2024-03-15"))
    joined = re.search(r"\(\d+\) (\w+)\nLeft keys \[1\]: [^\n]*\nRight keys \[1\]: [^\n]*\nJoin type: LeftOuter", plan)
    assert joined and joined[1] == "ShuffledHashJoin"
    assert "REPARTITION_BY_NUM" in plan


def test_core_jobs_stay_in_the_jvm(spark, tiny):
    state = files.read_state(spark, f"{tiny}/listing_state.parquet")
    snap = spark.read.parquet(f"{tiny}/crawl_snapshots.parquet").select("id", "href", "price", "updated_at")
    preds = spark.createDataFrame([("m", 1.0, 1.1)], "model_name string, price double, prediction double")
    for df in (clean.clean_listings(state), snapshot.merge_snapshot(state, snap, "2024-03-15", check_empty=False),
               evaluate.evaluate_models(preds)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
