"""The command line runs a job and writes its result to a new folder."""

from __future__ import annotations

from autolot.__main__ import main


def test_cli_writes_a_job_result(spark, tiny, tmp_path):
    out = str(tmp_path / "districts")
    main(["districts", "--data", tiny, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"district", "listings", "avg_price"}


def test_cli_prints_a_job_result(spark, tiny, capsys):
    main(["districts", "--data", tiny, "--show", "3"])
    assert "district" in capsys.readouterr().out
