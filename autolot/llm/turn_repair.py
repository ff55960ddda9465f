"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Each turn is kept (K), given the other role (R) or
deleted (D), and turns without text are inserted (I); the letters of the edits in
order are the conversation's audit.

Which edits are cheapest is found by divide and conquer.  What may follow depends
on one of four states only: nothing yet, after a system, a user or an assistant
turn.  For the middle of a conversation, one pass from its start and one from its
end give the cost of being in each state there.  The best state splits the task
in two, so no table of all turns and states is ever held.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.storage import materialize
from autolot.llm.streams import map_groups

#: Costs of edits, and of a turn that stays although its text breaks off.
REROLE, DELETE, INSERT, BROKEN = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn of each role, by the state before.
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: The state after a turn whose role can be chosen.
_CHOSEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_NEVER = float("inf")

#: What is wrong with a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def _edits_of(initial: str, fault: int) -> list[tuple[int, int, int, str]]:
    """Ways past one turn: state before, state after, cost and letters, the best for each two states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        at, cost, letters = before, 0, ""
        for _ in range(3):  # two inserted turns reach every state that can be reached
            ways = [(at, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                extra = BROKEN if fault == TRUNCATED else 0
                ways.append((_CHOSEN[at], REROLE + extra, "R"))
                if at in _AFTER.get(initial, {}):
                    ways.append((_AFTER[initial][at], extra, "K"))
            for after, price, letter in ways:
                way = (cost + price, letters + letter)
                best[before, after] = min(best.get((before, after), way), way)
            at, cost, letters = _CHOSEN[at], cost + INSERT, letters + "I"
    return [(before, after, *way) for (before, after), way in sorted(best.items())]


#: A turn's code is its place here: first letter of its role (else "?") and fault.
_CODES = [(initial, fault) for initial in "sua?" for fault in range(4)]
_EDITS = [_edits_of(*code) for code in _CODES]
#: Cost and letters of ending a conversation in each state.
_ENDS = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]


def turn_code(initial: str, fault: int) -> int:
    return _CODES.index((initial if initial and initial in "sua" else "?", fault))


def _from_start(codes: bytes, state: int) -> list[tuple[float, int]]:
    """Cost of being in each state after these turns, and the rank of its audit among the four.

    An audit up to here ends with a turn's own letter, so none is the beginning of
    another one, and the order of two stays the same whatever follows.
    """
    costs = [(0 if s == state else _NEVER, 0) for s in range(4)]
    for code in codes:
        best: list[tuple] = [(_NEVER, 0, "")] * 4
        for before, after, price, letters in _EDITS[code]:
            cost, rank = costs[before]
            if cost + price < _NEVER:
                best[after] = min(best[after], (cost + price, rank, letters))
        order = sorted(way[1:] for way in best)
        costs = [(way[0], order.index(way[1:])) for way in best]
    return costs


def _to_end(codes: bytes, ends: list[float]) -> list[float]:
    """Cost from each state before these turns to the end."""
    for code in reversed(codes):
        costs = [_NEVER] * 4
        for before, after, price, _ in _EDITS[code]:
            costs[before] = min(costs[before], price + ends[after])
        ends = costs
    return ends


def _audit(codes: bytes, state: int, ends: list[tuple[float, str]]) -> str:
    if len(codes) == 1:
        return min((price + ends[after][0], letters + ends[after][1]) for before, after, price, letters in _EDITS[codes[0]] if before == state)[1]
    middle = len(codes) // 2
    first, rest = _from_start(codes[:middle], state), _to_end(codes[middle:], [cost for cost, _ in ends])
    crossing = min(range(4), key=lambda s: (first[s][0] + rest[s], first[s][1]))
    return _audit(codes[:middle], state, [(0 if s == crossing else _NEVER, "") for s in range(4)]) + _audit(codes[middle:], crossing, ends)


@lru_cache(maxsize=10_000)
def _short_repair(codes: bytes) -> tuple[int, str]:
    return _to_end(codes, [cost for cost, _ in _ENDS])[_START], _audit(codes, _START, _ENDS)


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest edits, of equal ones the first by ASCII.

    ``codes`` has one ``turn_code`` per turn.
    """
    if not codes:
        return 0, ""
    return (_short_repair if len(codes) <= 16 else _short_repair.__wrapped__)(codes)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns that are used, nulls as empty texts, and a digest of role and text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


_REPORT = {"conv_id": "long", **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long"), "audit": "string"}


def _report(conversation: int | None, turns: Iterator[tuple]) -> Iterator[tuple]:
    codes, counts, illegal = bytearray(), [0] * 4, 0
    before, lowest, highest, distinct = None, None, None, 0
    seen: set[bytes] = set()
    for _, turn, digest, initial, blank, broken in turns:
        fault = BLANK if blank else DUPLICATE if digest in seen else TRUNCATED if broken else SOUND
        seen.add(digest)
        counts[fault] += 1
        codes.append(turn_code(initial, fault))
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != highest:
            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
    gaps = highest - lowest + 1 - distinct if distinct else 0
    yield (conversation, gaps, *counts[1:], illegal, *cheapest_repair(bytes(codes)))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, from its ``conv_id, turn, role, text`` rows.

    Turns are taken by number, those without one first and equal ones by a hash of
    role and text.  Returns per ``conv_id``: ``gaps``, the numbers missing between the first
    and the last turn; the turns that are ``blank``, ``duplicate`` (same role and
    text as an earlier one) or ``truncated`` (text doesn't end with ``.``, ``!`` or
    ``?``), each counted under the first that applies; ``illegal``, neighbours
    that can't follow each other; ``cost`` and ``audit`` of the repair.

    Null roles and texts count as empty; an empty or unknown role can't be kept.
    Turns with a null id are one conversation; without rows, nothing is returned.
    Other columns are ignored.  Texts stay where they are: a task gets hashes, and
    keeps some bytes for each turn of one conversation.
    """
    end = F.rtrim("text", F.lit(BLANKS))
    turns = _turns(conversations).select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("broken"))
    return map_groups(turns, ["turn", "digest"], _report, _REPORT)


def _repaired(conversation: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    state, step = _START, 0
    _, _, _, audit, _, _ = next(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)[4:]
        if letter == "D":
            continue
        state = _AFTER[role[0]][state] if letter == "K" else _CHOSEN[state]
        yield conversation, step, letter, role if letter == "K" else _ROLES[state], text
        step += 1


def repair_conversations(conversations: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    ``audits`` is what ``audit_conversations`` returns for the same rows.  Returns
    ``conv_id``, ``step`` (0, 1, ...), ``edit`` (K, R or I), ``role`` and ``text``;
    deleted turns are left out, and so are conversations of which nothing is left.
    Conversations are read as sorted streams, however long they are.
    """
    if audits is None:
        audits = materialize(audit_conversations(conversations), "audits")
    nothing = F.lit(None)
    heads = audits.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("binary").alias("digest"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    turns = _turns(conversations).select("conv_id", "turn", "digest", nothing.cast("string").alias("audit"), "role", "text")
    columns = {"conv_id": "long", "step": "long", "edit": "string", "role": "string", "text": "string"}
    # The audit comes first: it alone has neither a turn nor a digest.
    return map_groups(heads.unionByName(turns), ["turn", "digest"], _repaired, columns)
