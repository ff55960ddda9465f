"""Write conversations as training text from which every turn can be read back.

Each turn is written as a mark with its role, its text and an end mark::

    ### assistant: The text.
    </turn>

A text that itself holds a mark would read as other turns.  So each written turn
is parsed again and compared with its source; where they differ, what looks like
a mark gets a backslash, until the turn reads back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
_MARK = r"(?:### [A-Za-z0-9_.~%-]*: |</turn>)"
# Only the first of several backslashes can begin a match, so that long runs of them are read once.
_MARKED = re.compile(rf"(?<!\\)(\\*+)({_MARK})")
_ESCAPED = re.compile(rf"(?<!\\)\\(\\*+{_MARK})")
_TURN = re.compile(r"### ([A-Za-z0-9_.~%-]*): ")
_CLOSE = re.compile(r"\n</turn>\n")


class NotATurn(ValueError):
    """Text that doesn't follow the grammar."""


def unescape(body: str) -> str:
    """A text as it was before marks in it were escaped."""
    return _ESCAPED.sub(r"\1", body)


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """Read turns from written text: role, text, and where the text stands in it."""
    turns, at = [], 0
    while at < len(text):
        begin = _TURN.match(text, at)
        end = begin and _CLOSE.search(text, begin.end())
        if not end:
            raise NotATurn(text[at : at + 80])
        body = text[begin.end() : end.start()]
        if any(not mark[1] for mark in _MARKED.finditer(body)):
            raise NotATurn("a mark inside a text")
        turns.append((unquote(begin[1]), unescape(body), begin.end(), end.start()))
        at = end.end()
    return turns


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(written)] == [(role, text)]
    except NotATurn:
        return False


def write_turn(role: str, text: str) -> str:
    """Write one turn so that it parses to exactly this role and text."""
    head, body = f"### {quote(role, safe='')}: ", text
    while not _reads_back(written := head + body + END, role, text):
        body = _MARKED.sub(r"\\\1\2", body)
    return written


_TURNS = "conv_id long, turn long, role string, formatted string, text_begin long, text_end long, in_loss boolean"


def format_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Write every turn of every conversation; see the module for the form.

    Returns one row per turn: ``conv_id``, ``turn``, ``role``, ``formatted`` and
    the place of the text in it, ``text_begin`` to ``text_end``.  A conversation's
    training text is its turns' ``formatted`` one after the other, by turn; the
    loss mask covers the places of those texts that are ``in_loss``: the assistant's.
    Null roles and texts count as empty.  Repeated rows are repeated turns; other
    columns are ignored.  Turns are written where they are read, so that a
    conversation of any length is spread over many tasks.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [r or "" for r in batch.column("role").to_pylist()]
            written = [write_turn(r, t or "") for r, t in zip(roles, batch.column("text").to_pylist(), strict=True)]
            begins = [len(quote(r, safe="")) + 6 for r in roles]
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "role": pa.array(roles, pa.string()), "formatted": pa.array(written, pa.string()),
                "text_begin": pa.array(begins, pa.int64()), "text_end": pa.array([len(w) - len(END) for w in written], pa.int64()),
                "in_loss": pa.array([r == "assistant" for r in roles], pa.bool_())})

    chosen = conversations.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return chosen.mapInArrow(rows, _TURNS)


class Reader:
    """Digests of one conversation, taken turn by turn from its written text."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.loss_chars, self.written_chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, written: str, loss: slice) -> None:
        """Take the next turn; ``loss`` is the part of it under the loss mask."""
        self.written_chars += len(written)
        for role, text, _, _ in parse(written):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(written[loss])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conversation, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.written_chars}


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read written turns back and summarise each conversation.

    ``turns`` is what ``format_turns`` returns.  ``turns_sha256`` covers each
    turn's role and text, each followed by a line break; ``loss_sha256`` and
    ``loss_chars`` cover what stands under the loss mask, with nothing between.  Turns
    with the same number are taken in the order of their written text, those
    without a number first.  Conversations are read as a sorted stream, of which a
    task only holds one batch, however long a conversation is.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _DIGESTS.split(", "))])
        for batch in batches:
            for conversation, written, begin, end in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or now.conversation != conversation:
                    done += [now.row()] if now else []
                    now = Reader(conversation)
                now.add(written, slice(begin, end))
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        yield pa.RecordBatch.from_pylist([now.row()] if now else [], schema)

    masked = turns.select("conv_id", "turn", "formatted", "text_begin", F.when(F.col("in_loss"), F.col("text_end")).otherwise(F.col("text_begin")).alias("loss_end"))
    return masked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").drop("turn").mapInArrow(rows, _DIGESTS)
