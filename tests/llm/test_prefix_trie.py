"""What conversations share, against a trie held in Python."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from autolot.llm import prefix_trie
from autolot.llm.prefix_trie import Parentheses, shared_beginnings, trie_paths

SCHEMA = "conv_id long, turn long, role string, text string, nodes string, size long"


def test_closing_parentheses():
    rng = random.Random(1)
    for size in (1, 2, 31, 32, 33, 500, 5000):
        bits, depth, left = [], 0, size
        while left or depth:
            opens = left > 0 and (depth == 0 or rng.random() < (0.9 if len(bits) % 900 < 450 else 0.3))
            bits.append(opens)
            depth, left = depth + (1 if opens else -1), left - opens
        stack, expected = [], {}
        for place, opens in enumerate(bits):
            if opens:
                stack.append(place)
            else:
                expected[stack.pop()] = place
        places = np.flatnonzero(bits)
        assert Parentheses(np.array(bits)).find_close(places).tolist() == [expected[p] for p in places.tolist()]


def plain_trie(conversations: dict[int, list]) -> set[tuple]:
    members, children = defaultdict(set), defaultdict(set)
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(key)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return {(
        min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), sum(not children[n] for n in below(node)),
        sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)) for node in list(members)}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PART_NODES", 40)
    rng = random.Random(2)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["é", "bb", "", "c:c"])) for _ in range(rng.randint(0, 5))] for i in range(300)}
    conversations |= {1000 + i: [("user", "the same"), ("assistant", "again")] for i in range(200)}
    conversations[7] = [("user", f"turn {i}") for i in range(400)]
    rows = [(key, None if t == 0 else t, role or None, text or None, "clash", 1) for key, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", "clash", 1))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    found = shared_beginnings(trie_paths(spark.createDataFrame(rows, SCHEMA), ids)).drop("node").collect()
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_no_conversations(spark):
    assert shared_beginnings(trie_paths(spark.createDataFrame([], SCHEMA))).count() == 0
