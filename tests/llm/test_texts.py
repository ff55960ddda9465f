"""Benchmark passages, token counts and quality rules against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from autolot.llm import words
from autolot.llm.decontaminate import contamination
from autolot.llm.phrase_index import PhraseIndex
from autolot.llm.quality_rules import judge_documents
from autolot.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, words string, text_hash long"
ODD = [None, "", " ", "\n", "a", "<s> x </s>", "▁ a▁ ▁b", "  two  blanks ", "tab\tand space", "日本語 テキスト", "x" * 5000, "a\x00b", "🙂 🙂"]


def table(spark, texts):
    """Documents with an extra column whose name operators might use themselves."""
    return spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], SCHEMA)


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def test_phrase_index_finds_every_occurrence():
    rng = random.Random(5)
    for size in (1, 2, 30, 300):
        text = [rng.randint(1, 4) for _ in range(size)]
        index = PhraseIndex(np.array(text))
        phrases = np.array([[rng.randint(1, 5) for _ in range(3)] for _ in range(40)])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases.tolist(), low, high, strict=True):
            places = sorted(index.locate(np.arange(a, b)).tolist())
            assert places == [i for i in range(size - 2) if text[i : i + 3] == phrase]


def plain_hits(texts, items):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))

    rows = []
    for key, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            known = split(passage)
            length = min(13, len(known))
            windows = {tuple(known[i : i + length]) for i in range(len(known) - length + 1)} if known else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    hit |= set(range(i, i + length))
                    found.add(str(item))
        rows.append((key, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return rows


@pytest.mark.parametrize("block", [20_000_000, 40])
def test_contamination_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr("autolot.llm.decontaminate.BLOCK_CHARS", block)
    rng = random.Random(3)
    pick = lambda n: " ".join(rng.choices("alpha Beta gamma, delta! épsilon zeta9 eta".split(), k=n))
    passages = [pick(n) for n in (13, 14, 30, 40)]
    items = [*enumerate(passages, 9), (99, passages[0]), (7, "rare words"), (5, None), (6, "...")]
    texts = [*ODD, *passages, *(f"{pick(5)} {rng.choice(passages).upper()} {pick(n)}" for n in (1, 50, 400)), "Rare: WORDS", pick(300), passages[1], passages[2][:40]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(table(spark, texts), benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert sorted(map(tuple, found.collect())) == plain_hits(texts, items)


def test_contamination_without_rows(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination(table(spark, []), nothing).count() == 0
    assert not contamination(table(spark, ["some text"]), nothing).first()["contaminated"]


def test_token_counts_equal_those_of_whole_texts(spark):
    model = str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n▁abé🙂.,<s>", k=60)) for _ in range(200)]
    found = count_tokens(table(spark, texts), model).collect()
    assert sorted(map(tuple, found)) == [(i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in enumerate(texts)]
    assert count_tokens(table(spark, []), model).count() == 0


def plain_counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    often = Counter(windows)
    covered = {j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    prose = " ".join(f"word{rng.randint(1, 99999):x}s" for _ in range(200))
    repeated = " ".join(rng.choices("a b c".split(), k=60))
    line = "the same line again and again\n"
    texts = [*ODD, prose, repeated, line * 30, prose.upper(), prose.replace(" ", " | "), line + prose + "\n" + line, " ".join(["!!"] * 40), prose]
    judged = judge_documents(table(spark, texts))
    assert judged.select("document.*").columns == ["doc_id", "text", "words", "text_hash"]
    rows = sorted(judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect())
    for (_, *counts, failed, _), text in zip(rows, texts, strict=True):
        assert tuple(counts) == plain_counts(text)
        assert failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    n = len(ODD)
    assert [row["kept"] for row in rows] == [False] * n + [True, False, False, False, False, True, False, True]
    assert judge_documents(table(spark, [])).count() == 0


def test_word_hashes_dont_depend_on_windows(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["some words, and OTHERS " * 9, None, "x" * 70, "", "some words"])
    whole = words.split_words(texts, words.BETWEEN_BLANKS)
    monkeypatch.setattr(words, "WINDOW", 16)
    cut = words.split_words(texts, words.BETWEEN_BLANKS)
    assert (whole.hashes == cut.hashes).all() and (whole.bounds == cut.bounds).all()
    assert whole.of(4).tolist() == whole.of(0)[:2].tolist()[:1] + [whole.of(4)[1]]
