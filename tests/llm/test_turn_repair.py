"""Cheapest repairs of conversations against a search through all of them."""

from __future__ import annotations

import random
from functools import lru_cache

from autolot.llm.turn_repair import audit_conversations, cheapest_repair, repair_conversations, turn_code

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest long"


def plain_repair(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The least (cost, audit) that makes the role initials fit the pattern, by trying every edit."""
    @lru_cache(maxsize=None)
    def rest(i: int, last: str, inserted: int) -> tuple[float, str]:
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        nexts = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        chosen = nexts[-1]

        def go(cost, letter, *then):
            more = rest(*then)
            ways.append((cost + more[0], letter + more[1]))

        if inserted < 3:
            go(3, "I", i, chosen, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(4, "D", i + 1, last, 0)
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                go(3 + extra, "R", i + 1, chosen, 0)
                if initial in nexts:
                    go(extra, "K", i + 1, initial, 0)
        return min(ways, default=(float("inf"), ""))

    return rest(0, "", 0)


def test_repair_is_the_cheapest_and_first_by_letters():
    rng = random.Random(3)
    for _ in range(3000):
        turns = tuple((rng.choice("suuuaaa?"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 23)))
        assert cheapest_repair(bytes(turn_code(*turn) for turn in turns)) == plain_repair(turns), turns


def test_repaired_conversations(spark):
    long = [(5, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(3001)]
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "So."), (2, 4, "user", "So."), (2, 7, "tool", "x"), (2, 9, None, None),
        (3, 1, "assistant", " \n"), (None, 1, "user", "Alone?"), *long,
    ]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    audits = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    assert tuple(audits[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(audits[2])[1:] == (3, 1, 1, 1, 3, 14, "KDRD")
    assert tuple(audits[3])[1:] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(audits[None])[1:] == (0, 0, 0, 0, 0, 3, "KI")
    assert audits[5]["cost"] == 3 and audits[5]["audit"] == "I" + "K" * 3001
    repaired = {}
    for row in sorted(repair_conversations(table).collect(), key=lambda r: r["step"]):
        repaired.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    assert repaired[1] == [("K", "system", "Be brief."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")]
    assert repaired[2] == [("K", "user", "So."), ("R", "assistant", "x")]
    assert repaired[None] == [("K", "user", "Alone?"), ("I", "assistant", "")]
    assert [text for _, _, text in repaired[5]] == ["", *(text for _, _, _, text in long)]
    assert 3 not in repaired


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(nothing).count() == repair_conversations(nothing).count() == 0
