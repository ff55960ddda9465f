"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _extra string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}{rng.choice('lnrst')}" for _ in range(n))


def test_stages_drop_what_they_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(11)
    passage = prose(rng, 40)
    good = [prose(rng, 120) for _ in range(20)]
    texts = {
        **dict(enumerate(good)), 100: None, 101: "", 102: "too short", 103: "spam " * 200,
        104: good[3] + " tail", 105: good[3].upper().lower(), 106: prose(rng, 100) + " " + passage, 107: prose(rng, 30_000),
    }
    rows = [(i, t, "en", f"s{i % 3}", None, "x") for i, t in texts.items()] + [(5, good[5], "en", "s2", None, "x"), (None, prose(rng, 50), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    assert sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=str) == sorted([*range(20), 107, None], key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in packed for i in r["doc_ids"]} == {*range(20), 107, None}
    assert sum(r["n_chars"] for r in packed) == sum(len(t) for i, t in texts.items() if i < 20 or i == 107) + len(rows[-1][1])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
