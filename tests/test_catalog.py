"""The command line lists every job and runs one end to end."""

from __future__ import annotations

from motorlot.__main__ import main


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "newest_listings", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_explain_prints_the_plan(sf0001, capsys):
    assert main(["explain", "search_listings", sf0001]) == 0
    assert "Physical Plan" in capsys.readouterr().out
