"""Set operations and the daily snapshot merge with soft deletes.

Keys are the raw listing codes, compared as exact strings.  Every lookup
side is reduced to distinct keys first (a partial aggregation, so a key
repeated many times shrinks on the map side), which keeps joins from
multiplying state rows and bounds the cost of hot keys.  Joins are plain
equi-joins: Spark broadcasts a side only when adaptive execution measures
it under the broadcast threshold, and sort-merges otherwise.

Operators that take ``by`` work on many snapshots at once (one per value
of the ``by`` columns, e.g. per crawl day) against the same old state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.schemas import DETAIL_COLUMNS, LISTING_SCHEMA


class EmptySnapshotError(ValueError):
    """A day's snapshot has no cards; merging it would soft-delete every listing."""


def snapshot_keys(new: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL keys of a snapshot (per ``by`` group)."""
    return new.filter(F.col(key).isNotNull()).select(*by, key).distinct()


def state_keys(old: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-NULL keys of the state."""
    return old.filter(F.col(key).isNotNull()).select(key).distinct()


def _spread_keys(old: DataFrame, key: str) -> DataFrame:
    """The state's non-NULL keys, repeats included, over all shuffle partitions.

    Keys alone are so short that adaptive execution would merge their partitions
    until one task held millions of them; a given number of partitions is kept.
    """
    partitions = int(old.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return old.select(key).filter(F.col(key).isNotNull()).repartition(partitions, key)


def _per_group(keys: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repeat the old keys once per ``by`` group of the snapshot.

    The groups (crawl days) are few and known from the snapshot, so they
    are gathered as a literal array and exploded: a projection, not a
    join.
    """
    if not by:
        return keys
    groups = [tuple(r) for r in new.select(*by).distinct().collect()]
    if not groups:
        return keys.select(*[F.lit(None).cast(new.schema[b].dataType).alias(b) for b in by], *keys.columns).limit(0)
    arr = F.array(*[F.struct(*[F.lit(v).cast(new.schema[b].dataType).alias(b) for b, v in zip(by, g)])
                    for g in groups])
    return keys.select(F.explode(arr).alias("_g"), *keys.columns).select(
        *[F.col(f"_g.{b}").alias(b) for b in by], *keys.columns)


def retained_keys(old: DataFrame, new: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Distinct keys found in both the state and the snapshot."""
    return snapshot_keys(new, key, by).join(state_keys(old, key), key, "left_semi").select(*by, key)


def created_keys(old: DataFrame, new: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Distinct snapshot keys the state has never seen."""
    return snapshot_keys(new, key, by).join(state_keys(old, key), key, "left_anti").select(*by, key)


def deleted_keys(old: DataFrame, new: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Distinct state keys missing from the snapshot, earlier deletions included."""
    old_keys = _per_group(state_keys(old, key), new, by)
    return old_keys.join(snapshot_keys(new, key, by), [*by, key], "left_anti").select(*by, key)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Label every key of either side 'intersection', 'created' or 'deleted'.

    Values are not compared.  One full outer join of distinct keys.
    """
    o = _per_group(state_keys(old, key), new, by).withColumn("_old", F.lit(True))
    n = snapshot_keys(new, key, by).withColumn("_new", F.lit(True))
    j = o.join(n, [*by, key], "full_outer")
    change = (F.when(F.col("_old") & F.col("_new"), F.lit("intersection"))
              .when(F.col("_new"), F.lit("created"))
              .otherwise(F.lit("deleted")))
    return j.select(*by, key, change.alias("change"))


def _seen_flags(state: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    seen = snapshot_keys(snapshot, key).withColumn("_seen", F.lit(True))
    return state.join(seen, key, "left")


def touch_retained(state: DataFrame, snapshot: DataFrame, as_of: str, key: str = "id") -> DataFrame:
    """Set ``updated_at`` to ``as_of`` on rows whose key is in the snapshot; nothing else changes."""
    j = _seen_flags(state, snapshot, key)
    touched = F.when(F.col("_seen"), F.lit(as_of)).otherwise(F.col("updated_at"))
    return j.withColumn("updated_at", touched).select(*state.columns)


def soft_delete(state: DataFrame, snapshot: DataFrame, as_of: str, key: str = "id") -> DataFrame:
    """Set ``deleted_at`` to ``as_of`` on unseen rows whose ``deleted_at`` is still NULL."""
    j = _seen_flags(state, snapshot, key)
    deleted = F.when(F.col("_seen").isNull() & F.col("deleted_at").isNull(), F.lit(as_of)).otherwise(F.col("deleted_at"))
    return j.withColumn("deleted_at", deleted).select(*state.columns)


def _as_state(cards: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The state's columns taken from cards; those that cards lack are NULL."""
    return [(F.col(c) if c in cards.columns else F.lit(None)).cast(LISTING_SCHEMA[c].dataType).alias(c) for c in columns]


def created_rows(state: DataFrame, snapshot: DataFrame, key: str = "id") -> DataFrame:
    """Snapshot rows whose key the state has never seen, repeats included, as state rows."""
    new = snapshot.filter(F.col(key).isNotNull()).join(state_keys(state, key), key, "left_anti")
    return new.select(*_as_state(new, state.columns))


def append_created(state: DataFrame, snapshot: DataFrame, key: str = "id") -> DataFrame:
    """The state with the snapshot's unseen rows appended; other fields NULL."""
    return state.unionByName(created_rows(state, snapshot, key))


def with_seen_days(state: DataFrame, snapshots: DataFrame, key: str = "id", day: str = "crawl_date",
                   complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Everything that merging several days' snapshots needs, row by row.

    The stored rows and the cards of new listings on their first day, each with the days
    on which its listing was seen (``_seen``, ISO text) and, for new ones, the day they
    came (``_since``).  The state is shuffled once, however many days there are;
    ``state_after`` then gives the state after any of them without a shuffle.

    ``complete`` gets the rows of new listings and returns them with further fields filled.
    """
    cards = snapshots.filter(F.col(key).isNotNull()).withColumn("_since", F.col(day).cast("string"))
    seen = cards.groupBy(key).agg(F.collect_set("_since").alias("_seen"))
    # Only the ids seen are held in memory; a sort-merge join would sort the whole rows of the state.
    stored = state.join(seen.hint("shuffle_hash"), key, "left").select(*state.columns, "_seen", F.lit(None).cast("string").alias("_since"))
    first = seen.join(_spread_keys(state, key), key, "left_anti").withColumn("_since", F.array_min("_seen"))
    new = cards.join(first, [key, "_since"])
    new = new.select(*_as_state(new, state.columns), "_seen", "_since")
    # New rows are few: one file a partition would leave files too small to be read evenly.
    return stored.unionByName((complete(new) if complete else new).hint("rebalance"))


def state_after(rows: DataFrame, days: Sequence[str]) -> DataFrame:
    """The state after merging ``days`` (ISO text, in order) in rows of ``with_seen_days``."""
    came = F.col("_since").isNull() | (F.col("_since") <= days[-1])
    seen = F.coalesce(F.col("_seen"), F.array().cast("array<string>"))
    applied = F.array(*[F.lit(d) for d in days])

    def later(found: Column) -> Column:
        return F.filter(found, lambda d: F.col("_since").isNull() | (d > F.col("_since")))

    changed = {
        "updated_at": F.coalesce(F.array_max(later(F.array_intersect(applied, seen))), F.col("updated_at")),
        "deleted_at": F.coalesce(F.col("deleted_at"), F.array_min(later(F.array_except(applied, seen)))),
    }
    return rows.filter(came).select(*[
        changed[c].alias(c) if c in changed else F.col(c) for c in rows.columns if c not in ("_seen", "_since")])


def merge_snapshot(state: DataFrame, snapshot: DataFrame, as_of: str, key: str = "id",
                   check_empty: bool = True) -> DataFrame:
    """One daily merge: touch retained rows, soft-delete missing ones, append new ones.

    A known listing keeps its stored price and a returning one keeps its
    ``deleted_at``.  No row is ever removed, and merging the same snapshot
    twice equals merging it once.  An empty snapshot is refused, because a
    crawl that found nothing would mark every listing deleted.
    """
    snap = snapshot.filter(F.col(key).isNotNull())
    if check_empty and snap.isEmpty():
        raise EmptySnapshotError(f"snapshot for {as_of} has no cards")
    return state_after(with_seen_days(state, snap.withColumn("_day", F.lit(as_of)), key, "_day"), [as_of])


def detail_worklist(snapshot: DataFrame, state: DataFrame, key: str = "id", href: str = "href",
                    by: Sequence[str] = ()) -> DataFrame:
    """Distinct (key, link) of snapshot cards whose key is new: the detail pages to fetch.

    Listings already known are never listed, even if their details are
    missing; links may be NULL.
    """
    new = snapshot.filter(F.col(key).isNotNull()).join(state_keys(state, key), key, "left_anti")
    return new.select(*by, key, href).distinct()


def enrich_details(state: DataFrame, details: DataFrame, key: str = "id",
                   fields: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
    """Write detail fields onto every row of each key that has a detail row.

    ``details`` holds at most one row per key.  Its fields replace the
    row's, NULLs included; keys without a detail row are unchanged.
    """
    d = details.select(key, *[F.col(f).alias(f"_d_{f}") for f in fields]).withColumn("_hit", F.lit(True))
    j = state.join(d, key, "left")
    return j.select(*[
        F.when(F.col("_hit"), F.col(f"_d_{c}").cast(state.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in fields else F.col(c)
        for c in state.columns
    ])


def change_counts(state: DataFrame, snapshot: DataFrame, key: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Cards crawled, distinct new keys and rows stored after the merge (per ``by`` group).

    ``stored`` is the state's row count plus the rows the merge appends.
    Cards without a key count as none, but their group keeps its row.
    """
    known = state_keys(state, key).withColumn("_known", F.lit(True))
    flagged = snapshot.join(known, key, "left")
    stored_before = state.count()
    is_new = F.col(key).isNotNull() & F.col("_known").isNull()
    counts = flagged.groupBy(*by).agg(
        F.count(key).alias("crawled"),
        F.count_distinct(F.when(is_new, F.col(key))).alias("created"),
        F.count_if(is_new).alias("_appended"),
    )
    return counts.select(*by, "crawled", "created",
                         (F.lit(stored_before) + F.col("_appended")).alias("stored"))


__all__ = [
    "EmptySnapshotError", "snapshot_keys", "state_keys", "retained_keys", "created_keys",
    "deleted_keys", "snapshot_diff", "touch_retained", "soft_delete", "created_rows",
    "append_created", "with_seen_days", "state_after", "merge_snapshot", "detail_worklist", "enrich_details", "change_counts",
    "price_changes",
]


def price_changes(snapshots: DataFrame, key: str = "id", day: str = "crawl_date") -> DataFrame:
    """Per listing code seen with a price: the price on its first and last crawl day and the change.

    A day's price is the lowest one its cards showed that day.  The merge
    keeps only the first price a listing was seen at; this report keeps
    the movement.  Two aggregations, both partial on the map side.
    """
    daily = (snapshots.filter(F.col(key).isNotNull() & F.col("price").isNotNull())
             .groupBy(key, day).agg(F.min("price").alias("price")))
    spans = daily.groupBy(key).agg(
        F.min(F.struct(F.col(day).alias("d"), F.col("price").alias("p"))).alias("_first"),
        F.max(F.struct(F.col(day).alias("d"), F.col("price").alias("p"))).alias("_last"),
        F.count(F.lit(1)).alias("days_seen"),
    )
    return spans.select(
        key, F.col("_first.d").alias("first_day"), F.col("_first.p").alias("first_price"),
        F.col("_last.d").alias("last_day"), F.col("_last.p").alias("last_price"),
        (F.col("_last.p") - F.col("_first.p")).alias("change"), "days_seen")
