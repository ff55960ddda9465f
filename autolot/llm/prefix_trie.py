"""Count what conversations share at their beginnings, in a trie of turns.

Each distinct sequence of first turns is a node.  Conversations are sorted by
their turns and dealt to shards, so that a shard holds neighbouring branches.  It
writes its part of the trie as balanced parentheses: a node opens, its subtree
follows, and it closes.  Sums over a subtree are then differences of running sums.
Nodes above several shards have a part of their subtree in each; their parts are
added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.storage import materialize
from autolot.llm.streams import arrow_batches, map_groups

#: Nodes that a shard holds at once; a larger shard writes several parts.
PART_NODES = 1 << 20
#: Parentheses in one block, for which the lowest excess is known.
BLOCK = 64
#: Searches that run at once.
SEARCHES = 50_000
#: First turns that say to which shard a conversation goes.
SHARD_TURNS = 8


class Parentheses:
    """Balanced parentheses, which find the closing one of any opening one.

    The excess after a place is the number of open parentheses.  A tree over blocks
    holds the lowest excess within each, so a search jumps over whole subtrees.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        blocks = -(-len(opens) // BLOCK)
        self.leaves = 1 << max(blocks - 1, 0).bit_length()
        self.excess = np.full(self.leaves * BLOCK, len(opens) + 1, dtype=np.int64)
        self.excess[: len(opens)] = np.cumsum(np.where(opens, 1, -1))
        self.lowest = np.zeros(2 * self.leaves, dtype=np.int64)
        self.lowest[self.leaves :] = self.excess.reshape(-1, BLOCK).min(axis=1)
        level = self.leaves
        while level > 1:
            self.lowest[level // 2 : level] = self.lowest[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def _in_block(self, blocks: np.ndarray, targets: np.ndarray, after: np.ndarray) -> np.ndarray:
        """First place after ``after`` in each block with at most the target excess, or -1."""
        places = blocks[:, None] * BLOCK + np.arange(BLOCK)
        found = (self.excess[places] <= targets[:, None]) & (places > after[:, None])
        return np.where(found.any(axis=1), places[:, 0] + found.argmax(axis=1), -1)

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """The closing parenthesis of the opening one at each place."""
        if len(places) > SEARCHES:
            return np.concatenate([self.find_close(places[i : i + SEARCHES]) for i in range(0, len(places), SEARCHES)])
        targets = self.excess[places] - 1
        closes = self._in_block(places // BLOCK, targets, places)
        left = np.flatnonzero(closes < 0)
        nodes, wanted = places[left] // BLOCK + self.leaves, targets[left]
        climbing = np.ones(len(left), dtype=bool)
        while climbing.any():  # up, until a part to the right goes low enough
            found = climbing & (nodes % 2 == 0) & (self.lowest[np.minimum(nodes + 1, 2 * self.leaves - 1)] <= wanted)
            nodes = np.where(found, nodes + 1, np.where(climbing, nodes // 2, nodes))
            climbing &= ~found
        while (inner := nodes < self.leaves).any():  # and down to its first block that does
            first = np.minimum(2 * nodes, 2 * self.leaves - 1)
            nodes = np.where(inner, np.where(self.lowest[first] <= wanted, first, first + 1), nodes)
        closes[left] = self._in_block(nodes - self.leaves, wanted, places[left])
        return closes


def _part_sums(branches: list[tuple]) -> Iterable[tuple]:
    """Sums for all nodes of some neighbouring conversations; see ``_shard_sums``."""
    opens, keys, parents, weights, added = bytearray(), [], [], [], []
    path: list[bytes] = []
    stack: list[int] = []
    leaves: list[int] = []
    for turns, first_new, new_weights, is_leaf in branches:
        shared = 0
        while shared < len(path) and path[shared] == turns[shared]:
            shared += 1
        opens += bytes(len(path) - shared)
        del stack[shared:]
        for depth in range(shared, len(turns)):
            opens.append(1)
            parents.append(stack[-1] if stack else -1)
            stack.append(len(keys))
            keys.append(turns[depth])
            added.append(False)
            weights.append(0)
        for node, weight in zip(stack[first_new:], new_weights, strict=True):
            added[node], weights[node] = True, weight
        leaves += [stack[-1]] * is_leaf
        path = turns
    opens += bytes(len(path))

    bits = np.frombuffer(opens, dtype=np.bool_)
    places = np.flatnonzero(bits)
    closes = Parentheses(bits).find_close(places)
    nodes = np.arange(len(keys))
    behind = nodes + (closes - places + 1) // 2
    # A pair "()" is a leaf, unless its node has children in another shard.
    pairs = np.zeros(len(bits) + 1, dtype=np.int64)
    pairs[places[leaves] + 1] = 1
    rank, total = np.cumsum(pairs), np.concatenate([[0], np.cumsum(np.array(weights, dtype=np.int64))])
    parent = np.array(parents)[np.array(added)]
    children = np.bincount(parent[parent >= 0], minlength=len(keys))
    return zip(keys, children.tolist(), (rank[closes + 1] - rank[places]).tolist(), (total[behind] - total[nodes]).tolist(), strict=True)


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and savings below each node, as far as this shard's conversations add them.

    Every node is added by one conversation only, its smallest, which gives the
    place of its first new node, the weights from there on, and whether it ends in a leaf.
    """
    def parts() -> Iterator[Iterable[tuple]]:
        held, size = [], 0
        for row in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            held.append(row)
            size += len(row[0])
            if size >= PART_NODES:
                yield _part_sums(held)
                held, size = [], 0
        if held:
            yield _part_sums(held)

    return arrow_batches(chain.from_iterable(parts()), _SUMS)


_SUMS = {"node": "binary", "n_children": "long", "n_leaves": "long", "saved_bytes": "long"}
_PATHS = {"conv_id": "long", "nodes": "array<binary>", "parents": "array<binary>", "sizes": "array<long>"}


def _path(conversation: int, turns: Iterator[tuple]) -> Iterator[tuple]:
    nodes, sizes = [b""], [0]
    for _, _, digest, size in turns:
        if digest is not None:
            nodes.append(hashlib.blake2b(nodes[-1] + digest, digest_size=16).digest())
            sizes.append(size)
    yield conversation, nodes, [None, *nodes[:-1]], sizes


def trie_paths(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie nodes that each conversation passes, from its ``conv_id, turn, role, text`` rows.

    Returns ``conv_id``, ``nodes`` (the root, then one per turn), each one's parent, and
    ``sizes``, the bytes of each turn's text.  Turns are taken by number, those
    without one first and equal ones by a hash of role and text.  Null roles and
    texts count as empty; rows without an id are ignored, and so are other columns.
    ``ids`` may name conversations that have no turns; they end at the root.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if ids is not None:
        nothing = F.lit(None)
        turns = turns.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id"), *(nothing.cast(t).alias(n) for n, t in turns.dtypes[1:])))
    return map_groups(turns.where("conv_id IS NOT NULL"), ["turn", "digest"], _path, _PATHS)


def shared_beginnings(paths: DataFrame) -> DataFrame:
    """What conversations share, for each distinct sequence of first turns.

    ``paths`` is what ``trie_paths`` returns, best written to a table first.  Returns
    per ``node``: ``conv_id``, the smallest conversation that passes it; ``depth``;
    ``parent_conv_id``; ``n_convs`` that pass it; ``n_children``; ``n_leaves``, the
    nodes without children in its subtree; and ``saved_bytes``, the text that needn't be
    stored again below it if each node is stored once.  No conversation, no nodes.

    Copies of a conversation are counted before they are dealt out, so a frequent
    one is as much work as any other.  A conversation's node ids (16 bytes a turn)
    have to fit in one row.
    """
    steps = paths.select("conv_id", F.size("nodes").alias("length"), F.posexplode(F.arrays_zip("nodes", "parents", "sizes")).alias("depth", "step"))
    nodes = materialize(
        steps.groupBy(F.col("step.nodes").alias("node")).agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.first("step.parents").alias("parent"), F.count("*").alias("n_convs"),
            F.first("step.sizes").alias("size"), F.count_if(F.col("depth") == F.col("length") - 1).alias("n_ends")),
        "trie_nodes")
    weight = F.struct("depth", ((F.col("n_convs") - 1) * F.col("size")).alias("weight"))
    added = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(weight)).alias("new"), F.max(F.expr("n_convs = n_ends")).alias("is_leaf"))
    branches = added.join(paths, "conv_id").select("nodes", F.col("new")[0]["depth"].alias("first_new"), F.col("new.weight").alias("weights"), "is_leaf", "conv_id")
    shards = branches.repartitionByRange(F.slice("nodes", 2, SHARD_TURNS), "conv_id").sortWithinPartitions("nodes").drop("conv_id")
    sums = shards.mapInArrow(_shard_sums, ", ".join(f"{n} {t}" for n, t in _SUMS.items())).groupBy("node").agg(*(F.sum(c).alias(c) for c in list(_SUMS)[1:]))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(above, "parent", "left").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
