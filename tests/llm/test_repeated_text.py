"""Repeated text, against a search through all strings."""

from __future__ import annotations

import random
from collections import defaultdict

from autolot.llm.repeat_groups import SuffixArray, repeated_spans
from autolot.llm.repeated_text import remove_repeated_text


def places_of(strings: list[bytes], length: int) -> dict[bytes, list[tuple[int, int]]]:
    found = defaultdict(list)
    for i, string in enumerate(strings):
        for at in range(len(string) - length + 1):
            found[string[at : at + length]].append((i, at))
    return found


def spans(covered: set[int]) -> tuple[list[int], list[int]]:
    return sorted(i for i in covered if i - 1 not in covered), sorted(i + 1 for i in covered if i + 1 not in covered)


def plain_spans(strings: list[bytes], least: int) -> list[tuple[list[int], list[int]]]:
    covered = [set() for _ in strings]
    for places in places_of(strings, least).values():
        for i, at in places if len(places) > 1 else []:
            covered[i].update(range(at, at + least))
    return [spans(found) for found in covered]


def sample(rng: random.Random, letters: bytes, longest: int) -> list[bytes]:
    passages = [bytes(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(4)]
    return [b"".join(rng.choice([*passages, bytes(rng.choices(letters, k=3))]) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]


def test_groups_are_all_maximal_repeats():
    rng = random.Random(1)
    for round_ in range(300):
        strings, least = sample(rng, [b"ab", b"\x00\xff", b"abcdefgh"][round_ % 3], 40), rng.choice([1, 3, 8])
        array = SuffixArray(strings, least)
        found = {}
        for first, last, length in array.groups():
            places = sorted((int(array.string[p]), int(p - array.begin[array.string[p]])) for p in array.places[first : last + 1])
            i, at = places[0]
            found[strings[i][at : at + length]] = places
        expected = {}
        for length in range(least, max(map(len, strings)) + 1):
            for text, places in places_of(strings, length).items():
                before = {strings[i][at - 1] if at else (i, at) for i, at in places}
                after = {strings[i][at + length] if at + length < len(strings[i]) else None for i, at in places}
                if len(places) > 1 and (len(before) > 1 or any(at == 0 for _, at in places)) and (len(after) > 1 or None in after):
                    expected[text] = places
        assert found == expected


def test_spans_cover_what_is_repeated():
    rng = random.Random(2)
    for _ in range(200):
        strings, least = sample(rng, b"abc", 300), rng.choice([5, 70])
        assert repeated_spans(strings, least) == plain_spans(strings, least)


SCHEMA = "doc_id long, text string, kept string, anchor long"


def test_removed_text(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdé \n", k=rng.choice([99, 150, 201, 333, 900]))) for _ in range(12)]
    texts = ["".join(rng.choice([*passages, "".join(rng.choices("abcdé", k=40))]) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += [None, "", "short", passages[0], passages[0], "-" * 5000, "=-" * 700, "x" * 200, "y" * 201, *[texts[3] + str(i) for i in range(40)]]
    rows = [(None if i % 9 == 0 else i, text, "clash", 1) for i, text in enumerate(texts)] + [(3, texts[3], "clash", 1)] * 2
    found = sorted((tuple(row) for row in remove_repeated_text(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    raws = [(text or "").encode() for _, text, _, _ in rows]
    expected = []
    for (key, *_), raw, (begins, ends) in zip(rows, raws, plain_spans(raws, 200), strict=True):
        kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)], strict=True))
        expected.append((key, len(raw), kept, begins, ends))
    assert [(k, n, bytes(kept), b, e) for k, n, kept, b, e in found] == [(k, n, bytes(kept), b, e) for k, n, kept, b, e in sorted(expected, key=lambda r: repr((r[0], r[1], bytearray(r[2]), r[3], r[4])))]


def test_no_documents(spark):
    assert remove_repeated_text(spark.createDataFrame([], SCHEMA)).count() == 0
