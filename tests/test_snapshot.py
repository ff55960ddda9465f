"""Set operations and the daily merge: hand cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from autolot.operators import snapshot
from autolot.schemas import LISTING_SCHEMA


def state_of(spark, rows):
    """Listing rows from (id, price, updated_at, deleted_at) tuples."""
    full = []
    for id_, price, upd, dele in rows:
        r = {f.name: None for f in LISTING_SCHEMA.fields}
        r.update(id=id_, price=price, updated_at=upd, deleted_at=dele, href=f"h-{id_}")
        full.append(tuple(r[f.name] for f in LISTING_SCHEMA.fields))
    return spark.createDataFrame(full, LISTING_SCHEMA)


def snap_of(spark, rows, day):
    return spark.createDataFrame([(i, f"h-{i}", p, day) for i, p in rows],
                                 "id string, href string, price bigint, updated_at string")


def test_diff_labels_partition_the_keys(spark):
    old = state_of(spark, [("a", 1, "d0", None), ("b", 1, "d0", None), ("b", 2, "d0", None)])
    new = snap_of(spark, [("b", 1), ("c", 1)], "d1")
    got = {r["id"]: r["change"] for r in snapshot.snapshot_diff(old, new).collect()}
    assert got == {"a": "deleted", "b": "intersection", "c": "created"}


def test_listing_that_returns_keeps_first_price_and_old_deletion(spark):
    state = state_of(spark, [("x", 100, "2024-01-01", None)])
    for day, seen in (("2024-01-02", False), ("2024-01-03", False), ("2024-01-04", True)):
        snap = snap_of(spark, [("x", 999)] if seen else [("other", 1)], day)
        state = spark.createDataFrame(snapshot.merge_snapshot(state, snap, day).collect(), LISTING_SCHEMA)
    x = [r for r in state.collect() if r["id"] == "x"]
    assert len(x) == 1
    assert (x[0]["updated_at"], x[0]["deleted_at"], x[0]["price"]) == ("2024-01-04", "2024-01-02", 100)


def test_repeated_cards_append_repeats_but_never_multiply_known_rows(spark):
    state = state_of(spark, [("k", 1, "d0", None)])
    snap = snap_of(spark, [("n", 5), ("n", 5), ("k", 7), ("k", 7)], "d1")
    out = snapshot.merge_snapshot(state, snap, "d1").collect()
    assert sum(r["id"] == "n" for r in out) == 2
    assert sum(r["id"] == "k" for r in out) == 1


def test_merge_is_idempotent(spark):
    state = state_of(spark, [("a", 1, "d0", None), ("b", 2, "d0", "d0")])
    snap = snap_of(spark, [("b", 3), ("c", 4)], "d1")
    once = snapshot.merge_snapshot(state, snap, "d1")
    once = spark.createDataFrame(once.collect(), LISTING_SCHEMA)
    twice = snapshot.merge_snapshot(once, snap, "d1")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_empty_snapshot_is_refused(spark):
    state = state_of(spark, [("a", 1, "d0", None)])
    empty = snap_of(spark, [(None, 1)], "d1")
    with pytest.raises(snapshot.EmptySnapshotError):
        snapshot.merge_snapshot(state, empty, "d1")


def test_enrich_writes_details_onto_every_row_of_the_key(spark):
    state = state_of(spark, [("a", 1, "d0", None), ("a", 2, "d0", None), ("b", 3, "d0", None)])
    details = spark.createDataFrame([("a", "Brand", None)], "id string, brand string, year bigint")
    out = snapshot.enrich_details(state, details, fields=("brand", "year")).collect()
    assert sorted(r["brand"] for r in out if r["id"] == "a") == ["Brand", "Brand"]
    assert [r["brand"] for r in out if r["id"] == "b"] == [None]


def test_change_counts_per_day(spark):
    state = state_of(spark, [("a", 1, "d0", None)])
    snaps = spark.createDataFrame(
        [("d1", "a", "h", 1, "d1"), ("d1", "n", "h", 1, "d1"), ("d1", "n", "h", 1, "d1"), ("d1", None, "h", 1, "d1")],
        "crawl_date string, id string, href string, price bigint, updated_at string")
    row = snapshot.change_counts(state, snaps, by=["crawl_date"]).first()
    assert (row["crawled"], row["created"], row["stored"]) == (3, 1, 3)


def test_days_merged_together_equal_days_merged_in_turn_without_another_shuffle(spark, capsys):
    state = state_of(spark, [("a", 1, "d0", None), ("a", 2, "d0", "d0"), ("b", 1, "d0", None), (None, 1, "d0", None)])
    shown = {"d1": [("a", 5), ("n", 6), ("n", 7), (None, 1)], "d2": [("b", 5), ("m", 1)], "d3": [("n", 8), ("m", 2)]}
    snaps = None
    for day, rows in shown.items():
        snap = snap_of(spark, rows, f"{day} 10:00").withColumn("crawl_date", F.lit(day))
        snaps = snap if snaps is None else snaps.unionByName(snap)
    rows = snapshot.with_seen_days(state, snaps).localCheckpoint()
    want = {
        "d1": [("a", 1, "d1", None), ("a", 2, "d1", "d0"), ("b", 1, "d0", "d1"), (None, 1, "d0", "d1"),
               ("n", 6, "d1 10:00", None), ("n", 7, "d1 10:00", None)],
        "d3": [("a", 1, "d1", "d2"), ("a", 2, "d1", "d0"), ("b", 1, "d2", "d1"), (None, 1, "d0", "d1"),
               ("n", 6, "d3", "d2"), ("n", 7, "d3", "d2"), ("m", 1, "d3", None)],
    }
    for last, expected in want.items():
        after = snapshot.state_after(rows, [d for d in shown if d <= last])
        got = after.select("id", "price", "updated_at", "deleted_at").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
        after.explain()
    assert "Exchange" not in capsys.readouterr().out
