"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from autolot.llm import near_duplicates
from autolot.llm.graph import components

SCHEMA = "doc_id long, text string, node string, size long"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(row[1]) for row in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    smallest: dict[int, int] = {}
    for i, row in enumerate(rows):
        smallest[find(i)] = min(row[0], smallest.get(find(i), row[0]))
    return sorted((row[0], len(sets[i]), smallest[find(i)]) for i, row in enumerate(rows))


def copies(seed: int) -> list[tuple]:
    """Texts made up for the test: chains of edited copies, shared passages, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", "One  two\nthree", "ÉTÉ", "été"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([6, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words[:30] + passage))
    texts += texts[9:14]
    return [(i * 3, text, "clash", i) for i, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)  # groups of several blocks
    rows = copies(seed)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert found.count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(90, 90), (100, 90)}
