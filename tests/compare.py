"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    return v


def normalise_rows(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, rel: float = 1e-6) -> None:
    left = spark_rows(df)
    right = duck_rows(con, sql)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
