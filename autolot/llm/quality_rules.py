"""Filter documents by quality rules, cheapest and most decisive first.

Every rule is a condition on a text's words, lines or symbols that rejects it.
A text has to pass all of them, so their order doesn't change the verdict, but
it does change the work: a rule isn't evaluated once another has rejected.  So
each rule's time and rejections are measured on a sample, and the rules are
ordered by rejections per second.  All of this runs as Spark SQL expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.storage import materialize

#: Documents read to order the rules; any sample gives the same verdicts.
SAMPLE_DOCUMENTS = 2_000
#: Words in the windows whose repetition is counted: a power of two.
WINDOW = 8

_BLANKS = " \t\n\x0b\x0c\r"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the windows' hashes in order."""
    def repeated(placed: Column) -> Column:
        last = F.size(placed) - 1
        return F.filter(placed, lambda window, i: (
            ((i > 0) & (F.get(placed, i - 1)["hash"] == window["hash"])) | ((i < last) & (F.get(placed, i + 1)["hash"] == window["hash"]))))

    placed = F.sort_array(F.transform(windows, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("place"))))
    places = F.sort_array(F.transform(_bound(placed, repeated), lambda window: window["place"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places, start,
        lambda done, place: F.struct((done["total"] + F.least(F.lit(WINDOW), place - done["last"])).alias("total"), place.alias("last")),
        lambda done: done["total"])


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a text, from its text, words and counts."""

    name: str
    rejects: Column


def default_rules(text: Column) -> list[Rule]:
    """Rules for prose in any language that puts blanks between words.

    They use the counts that ``judge_documents`` adds.
    """
    n_words, n_symbols = F.col("n_words"), F.col("n_symbols")
    return [
        # Markup, tables and decorated text: more than one symbol in ten words.
        Rule("symbols", n_symbols * 10 > n_words),
        # Shouting: more than half of all characters are capitals A-Z.
        Rule("capitals", F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 2 > F.col("word_chars")),
        # More than three words in ten end in exclamation or question marks.
        Rule("exclamations", F.regexp_count(text, F.lit(r"[!?](?=\s|$)")) * 10 > n_words * 3),
        # More lines repeat earlier ones than don't.
        Rule("repeated lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        # Words are on average shorter than 2 or longer than 15 characters.
        Rule("word length", (F.col("word_chars") < n_words * 2) | (F.col("word_chars") > n_words * 15)),
        # Mostly numbers: more digits than other characters of words.
        Rule("digits", F.length(F.regexp_replace(text, "[^0-9]+", "")) * 2 > F.col("word_chars")),
    ]


def _with_following(hashes: str, distance: int) -> Column:
    return F.transform(hashes, lambda first, i: F.xxhash64(first, F.get(hashes, i + distance)))


def _measured(documents: DataFrame, text: str) -> DataFrame:
    """Each row as the struct ``document``, its text and its counts."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.struct("*").alias("document"), whole.alias("text")).select(
        "document", "text", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_BLANKS))) > 0).alias("lines"))
    rows = rows.select(
        "document", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    width = 1
    while width < WINDOW:  # a window's hash comes from those of its halves
        rows, width = rows.withColumn("hashes", _with_following("hashes", width)), width * 2
    rows = rows.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))))
    repeated = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _covered(F.col("hashes"))).otherwise(0)
    return rows.withColumn("n_repeat_words", repeated.cast("long")).drop("hashes")


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Order rules by the share of the sample that they reject per second.

    ``sample`` has the columns that the rules use.  Reading it is timed as well
    and taken off each rule's time.
    """
    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.col("n_words") < 0)
    reading, _ = timed(F.col("n_words") < 0)
    worth = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects)
        worth[rule.name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Count what the rules look at and say which documents to keep.

    Returns each row as the struct ``document`` with ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in runs of 8
    that occur more than once), ``base_failed`` (fewer than 20 words, or over 30 %
    of them repeated) and ``kept``: passed that and every rule.  Words stand between
    blanks, tabs and line breaks.  A null or empty text has no words and isn't kept.
    Repeated rows are each judged; ``document`` keeps all columns, whatever their names.
    """
    rules = default_rules(F.col("text")) if rules is None else rules
    total = documents.count()
    if len(rules) > 1 and total:
        sample = _measured(documents.sample(min(1.0, SAMPLE_DOCUMENTS / total), seed=3), text)
        rules = order_rules(materialize(sample.drop("document"), "rule_sample"), rules)
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    base = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    judged = _measured(documents, text).withColumn("base_failed", base)
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(verdict, F.lit(True)))
    # Always true, but unlike ``kept`` alone a filter on it isn't pushed below the steps that
    # count repeated words.  There it would compute each step again for each word of the next.
    above = F.monotonically_increasing_id() >= 0
    return judged.withColumn("kept", kept & above).drop("text", "n_lines")
