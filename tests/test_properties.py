"""Property-based checks of the merge laws and of fitting on train rows only."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autolot.operators import features, snapshot
from autolot.schemas import LISTING_SCHEMA

IDS = st.lists(st.sampled_from(["a", "b", "c", "d", "Mã: 1", " Mã: 1", "Mã: 01", ""]), max_size=8)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def state_of(spark, ids, deleted):
    rows = []
    for n, i in enumerate(ids):
        r = {f.name: None for f in LISTING_SCHEMA.fields}
        r.update(id=i, href=f"h{n}", price=n, updated_at="d0", deleted_at="d0" if n in deleted else None)
        rows.append(tuple(r[f.name] for f in LISTING_SCHEMA.fields))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def snap_of(spark, ids):
    return spark.createDataFrame([(i, f"s{n}", 100 + n, "d1") for n, i in enumerate(ids)],
                                 "id string, href string, price bigint, updated_at string")


@FAST
@given(old=IDS, new=IDS.filter(bool), deleted=st.sets(st.integers(0, 7)))
def test_merge_laws(spark, old, new, deleted):
    state, snap = state_of(spark, old, deleted), snap_of(spark, new)
    once = spark.createDataFrame(snapshot.merge_snapshot(state, snap, "d1").collect(), LISTING_SCHEMA)
    rows = once.collect()
    assert len(rows) == len(old) + sum(1 for i in new if i not in set(old))
    twice = snapshot.merge_snapshot(once, snap, "d1").collect()
    assert sorted(twice) == sorted(rows)
    for r in rows:
        if r["id"] in set(old):
            assert r["price"] is not None and r["price"] < 100
            assert r["updated_at"] == ("d1" if r["id"] in set(new) else "d0")


@FAST
@given(old=IDS, new=IDS)
def test_diff_partitions_the_union(spark, old, new):
    diff = snapshot.snapshot_diff(state_of(spark, old, set()), snap_of(spark, new)).collect()
    labels = {r["id"]: r["change"] for r in diff}
    assert len(labels) == len(diff)
    assert set(labels) == set(old) | set(new)
    for i, c in labels.items():
        assert c == ("intersection" if i in old and i in new else "created" if i in new else "deleted")


def test_changing_test_rows_never_changes_fitted_statistics(spark):
    rows = [(str(i), "train" if i % 5 else "test", 2010 + i % 12, 1000 * i, f"b{i % 4}") for i in range(200)]
    df = spark.createDataFrame(rows, "id string, split string, year int, kilometers bigint, brand string")
    changed = df.withColumn("kilometers", F.when(F.col("split") == "test", F.col("kilometers") * 7)
                            .otherwise(F.col("kilometers"))).withColumn(
        "brand", F.when(F.col("split") == "test", F.lit("zz")).otherwise(F.col("brand")))
    roles = features.Roles(("year", "kilometers"), ("brand",))

    def fitted(d):
        model = features.fit_preprocessing(d.filter("split = 'train'"), roles, label="price")
        scaler = model.stages[3]
        indexer = model.stages[4]
        return list(scaler.mean), list(scaler.std), indexer.labelsArray

    assert fitted(df) == fitted(changed)
