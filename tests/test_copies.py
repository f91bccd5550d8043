"""Stored copies are removed whether rows come from files or from a plan."""

from __future__ import annotations

from motorlot.operators.copies import drop_copies

ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "n"), (None, "n")]


def _check(df):
    assert sorted(drop_copies(df, ["k"]).collect(), key=repr) == sorted({r for r in df.collect()}, key=repr)


def test_rows_from_a_plan(spark):
    _check(spark.createDataFrame(ROWS, "k int, v string"))


def test_rows_from_files(spark, tmp_path):
    spark.createDataFrame(ROWS, "k int, v string").repartition(3).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    _check(df)
    _check(df.where("v <> 'b'"))


def test_no_copies_and_over_the_limit(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], "k int, v string")
    assert drop_copies(df, ["k"]).count() == 10
    dup = df.union(df)
    assert drop_copies(dup, ["k"], limit=3).count() == 10
