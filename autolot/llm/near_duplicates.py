"""Exact similarity join of documents on their word shingles, by token groups.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  Comparing each document with each other is out of the
question, so documents are compared with *groups* of similar documents:

1. Each document becomes a set of 64-bit shingle hashes; equal sets are one
   node from here on, however many documents share them.
2. Only a part of each set, its signature, is looked up.  Signatures are long
   enough that linked sets always share a few of their shingles, and hold
   shingles that are frequent in the corpus last.
3. Each set is compared with a leader, of the first or last sets in its shingles'
   lists the one it shares most with.  This gathers copies of one text into a
   group without comparing them with each other.
4. Each set that shares enough signature shingles with another group is
   looked up in the group's token union: first in the largest such group, then,
   if groups are still apart, in all others.  If even the union holds too few of
   its shingles, no member can be similar; else the group is opened and its
   members are compared one by one.

No candidate is dropped at any point, so the links between groups are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.graph import components
from autolot.llm.storage import materialize
from autolot.llm.words import BETWEEN_BLANKS, split_words, window_hashes

#: Documents read to find frequent shingles.  They only decide the order of a
#: signature's shingles, so that any sample gives the same links.
SAMPLE_DOCUMENTS = 24_000
#: Frequent shingles kept from that sample, sent to every task (2 MB).
MAX_FREQUENT = 262_144
#: Shingles in one block of a group, and in the queries compared with a block at once.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty without words."""
    words = split_words(texts, BETWEEN_BLANKS)
    return [np.unique(window_hashes(words.of(i), width)) for i in range(len(texts))]


def _needed(size, percent: int):
    """Shingles that a set must share with a linked set at least."""
    return -(-size * percent // 100)


def _shared(size, percent: int):
    """Signature shingles that linked sets of this size or more have in common."""
    return 1 + size * (100 - percent) // 400


def _least_shared(size: Column, percent: int) -> Column:
    """As ``_shared``, of the smallest set that can be linked with one of this size."""
    smallest = F.floor((size * percent + 99) / 100)
    return (1 + F.floor(smallest * (100 - percent) / 400)).cast("long")


def _set_id(tokens: np.ndarray) -> int:
    """One number for a set: equal sets, and only they, have the same."""
    parts = tokens * np.uint64(0x9FB21C651E98DF25)
    return (int(np.bitwise_xor.reduce(parts ^ (parts >> np.uint64(28)))) + 3 * int(np.sum(tokens))) & (2**63 - 1)


def frequent_shingles(documents: DataFrame, text: str, width: int) -> np.ndarray:
    """Shingles that occur in several sampled documents, most frequent last."""
    total = documents.count()
    sample = documents.select(F.col(text).alias("text")).sample(min(1.0, SAMPLE_DOCUMENTS / max(total, 1)), seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [np.concatenate([*shingle_sets(batch.column(0), width), np.zeros(0, np.uint64)]) for batch in batches]
        tokens, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        often = n > 1
        yield pa.record_batch({"token": tokens[often].view(np.int64), "n": n[often].astype(np.int64)})

    counted = sample.repartition(3).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counted.where("n > 2").orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).toPandas()
    return top["token"].to_numpy(dtype=np.int64)[::-1].copy().view(np.uint64)


def _signatures(documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """One row per document: its set's id and size, and the set's signature.

    The signature is left out where the same task has given it before.
    """
    frequent = frequent_shingles(documents, text, width)
    order = np.argsort(frequent)
    ordered = frequent[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, signatures = [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                node, size = (_set_id(tokens), len(tokens)) if len(tokens) else (None, 0)
                nodes.append(node)
                sizes.append(size)
                if node is None or node in seen:
                    signatures.append(tokens[:0])
                    continue
                seen.add(node)
                length = size - _needed(size, percent) + _shared(size, percent)
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, tokens), len(ordered) - 1)
                    often = ordered[at] == tokens
                    late = tokens[often][np.argsort(order[at[often]])]
                    tokens = np.concatenate([tokens[~often], late])
                signatures.append(tokens[:length])
            ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
            values = np.concatenate([*signatures, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch({
                "key": batch.column(0), "node": pa.array(nodes, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "signature": pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
            })

    chosen = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(rows, "key long, node long, size long, signature array<long>")


def _sets_of(documents: DataFrame, nodes: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """The whole shingle sets of some nodes, read again from one document of each.

    ``nodes`` has ``key``, ``node``, ``leader`` and ``leads``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                sets = shingle_sets(part.column("text"), width)
                # A key that several documents share can bring in another text.
                right = [len(s) > 0 and _set_id(s) == node for s, node in zip(sets, part.column("node").to_pylist(), strict=True)]
                yield pa.record_batch({
                    "node": part.column("node"), "leader": part.column("leader"), "leads": part.column("leads"), "size": pa.array(map(len, sets), pa.int64()),
                    "tokens": pa.array([s.tobytes() for s in sets], pa.binary())}).filter(pa.array(right, pa.bool_()))

    chosen = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = chosen.join(nodes, "key").select("node", "leader", "leads", "text")
    return found.mapInArrow(rows, "node long, leader long, leads boolean, size long, tokens binary")


def _linked_with_leader(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets and the leader that each is to be compared with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for mine, other in zip(batch.column("tokens"), batch.column("others"), strict=True):
                short, long = sorted((np.frombuffer(side.as_buffer(), np.uint64) for side in (mine, other)), key=len)
                common = np.count_nonzero(long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short)
                linked.append(common * 100 >= percent * (len(short) + len(long) - common))
            yield pa.record_batch({"a": batch.column("node"), "b": batch.column("leader")}).filter(pa.array(linked, pa.bool_()))

    others = sets.where("leads").select(F.col("node").alias("leader"), F.col("tokens").alias("others"))
    pairs = sets.where("leader is not null").join(others, "leader").select("node", "leader", "tokens", "others")
    return pairs.mapInArrow(compare, "a long, b long")


def _open_groups(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links between query sets and the members of the groups they are matched with.

    Both have ``group``, ``node``, ``size`` and ``tokens``.  A group is held in
    blocks of bounded size; each keeps the union of its members' tokens.
    """
    weight = members.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    load = queries.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("turns"))
    spread = materialize(weight.join(load, "group"), "spread")
    place = F.pmod(F.hash("node"), F.col("blocks")).alias("block")
    turn = F.pmod(F.hash("node"), F.col("turns")).alias("turn")
    held = members.join(spread, "group").select(
        "group", place, F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "node", "tokens")
    asked = queries.join(spread, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), turn, "node", "tokens",
    ).toDF("asked_group", "asked_block", "asked_turn", "query", "shingles")

    def compare(group: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        if len(group) and len(asking):
            parts = [np.frombuffer(t, np.uint64) for t in group["tokens"]]
            sizes = np.array([len(p) for p in parts])
            tokens, owners = np.concatenate(parts), np.repeat(np.arange(len(parts)), sizes)
            by_token = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[by_token], owners[by_token]
            union, first = np.unique(tokens, return_index=True)
            last = np.append(first[1:], len(tokens))
            names = group["node"].to_numpy()
            for node, raw in zip(asking["query"], asking["shingles"], strict=True):
                query = np.frombuffer(raw, np.uint64)
                at = np.minimum(np.searchsorted(union, query), len(union) - 1)
                at = at[union[at] == query]
                if len(at) * 100 < percent * len(query):
                    continue  # not even all members together hold enough of it
                lengths = last[at] - first[at]
                where = np.repeat(first[at] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
                common = np.bincount(owners[where], minlength=len(parts))
                linked = np.flatnonzero(common * 100 >= percent * (len(query) + sizes - common))
                found += [(int(node), int(names[i])) for i in linked[:1] if names[i] != node]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    asked = asked.groupBy("asked_group", "asked_block", "asked_turn")
    return held.groupBy("group", "block", "turn").cogroup(asked).applyInPandas(compare, "a long, b long")


def _group_lists(shared: DataFrame, grouped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of all groups, and the signature shingles that several groups have.

    ``shared`` holds the signature shingles that several sets have; those that
    only one group has need no look.
    """
    lists = shared.join(grouped, "node", "left").select(
        "token", "node", "size", "reach", F.coalesce("root", "node").alias("group"))
    members = lists.select("group", "node").distinct()
    lists = materialize(lists.join(members.groupBy("group").agg(F.count("*").alias("members")), "group"), "members")
    several = lists.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members, lists.join(several.select("token"), "token", "left_semi")


def _one_group_each(lists: DataFrame, rank: Column) -> DataFrame:
    """For each set, one other group to look it up in.

    Each shingle names the highest of its groups by ``rank``, and each set takes
    the group that most of its shingles name.  So there are never more rows than
    shingles, however many sets share one.
    """
    named = lists.groupBy("token").agg(F.max_by("group", F.struct(rank, "group")).alias("other"))
    counts = lists.join(named, "token").where("group <> other").groupBy("node", "other").count()
    return counts.groupBy("node").agg(F.max_by("other", F.struct("count", "other")).alias("group"))


def _all_groups(lists: DataFrame, percent: int) -> DataFrame:
    """For each set, all larger groups that can hold a set linked with it.

    All sets list their shingles in one order.  So if a shingle is the first that
    two sets share, both share at most what follows it in the shorter rest.
    ``reach`` is ``percent`` times the size of the largest set that can still be
    linked then.  Passages that many texts hold stand last in the order, and so
    don't bring together texts that share little else.
    """
    others = lists.groupBy("token", F.col("group").alias("other"), F.col("members").alias("others")).agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    return (
        lists.join(others, "token")
        .where("(members, group) < (others, other)")
        .where((F.col("reach") >= F.col("smallest") * percent) & (F.col("farthest") >= F.col("size") * percent))
        .select(F.col("other").alias("group"), "node").distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Words stand between spaces, tabs and line breaks; the case of A-Z doesn't
    count.  A set holds the distinct runs of ``width`` words, or the whole text
    as one run if it has fewer.  Two documents are linked when their sets'
    intersection is at least ``percent`` percent of their union.

    Returns one row per document: ``key``'s column, ``n_shingles`` and
    ``component_id``, the smallest key that can be reached over links, its own
    included.  Documents without words (null, empty or blank texts) have an
    empty set and are linked with nothing, and so is a text that only documents
    without an id hold.  Repeated rows are returned as often
    as they occur.  Other columns are ignored.
    """
    rows = materialize(_signatures(documents, key, text, width, percent), "signatures")
    lists = rows.select("node", "size", F.posexplode("signature").alias("at", "token"))
    reach = (F.col("size") * 100 - F.col("at") * (100 + percent)).alias("reach")
    whole = F.min("node").over(_by("token")).alias("first"), F.max("node").over(_by("token")).alias("last")
    shared = lists.select("token", "node", "size", reach, *whole).where("first < last").distinct()
    enough = shared.groupBy("node", "size").count().where(F.col("count") >= _least_shared(F.col("size"), percent)).select("node")
    shared = materialize(shared.join(enough, "node", "left_semi"), "lists")

    leader = F.when(F.col("token") % 2 == 0, F.col("first")).otherwise(F.col("last"))
    tried = (
        shared.select("node", "size", leader.alias("leader")).where("node <> leader")
        .groupBy("leader", "node", "size").count()
        .where(F.col("count") * 4 >= _least_shared(F.col("size"), percent))
        .groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    )
    nodes = rows.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    leads = tried.select(F.col("leader").alias("node"), F.lit(True).alias("leads")).distinct()
    nodes = materialize(nodes.join(tried, "node", "left").join(leads, "node", "left"), "nodes")
    sets = materialize(_sets_of(documents, nodes, key, text, width), "sets")

    links = materialize(_linked_with_leader(sets, percent), "links")

    sets = sets.drop("leader", "leads")
    # Looking each set up in one large group first joins most groups, and leaves few for the full look.
    for rank in (F.col("members"), None):
        members, lists = _group_lists(shared, components(links))
        asked = materialize(_all_groups(lists, percent) if rank is None else _one_group_each(lists, rank), "asked")
        opened = members.join(asked.select("group").distinct(), "group", "left_semi")
        links = materialize(links.unionByName(_open_groups(opened.join(sets, "node"), asked.join(sets, "node"), percent)), "links")
    roots = components(links)

    found = rows.select("key", "size", "node").join(roots, "node", "left").select(
        "key", "size", F.coalesce("root", "node").alias("class"))
    smallest = found.where("class is not null").groupBy("class").agg(F.min("key").alias("smallest"))
    return found.join(smallest, "class", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))


def _by(column: str):
    from pyspark.sql import Window

    return Window.partitionBy(column)
