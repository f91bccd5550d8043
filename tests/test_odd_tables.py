"""Every job runs on the small tables with NULLs, repeated rows and repeated keys,
and matches its expected-result SQL where one sits beside it."""

from __future__ import annotations

import sys

import pytest

from motorlot.plans.catalog import jobs
from tests.compare import assert_same, duck

JOBS = jobs()


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_tables(spark, odd, con, name):
    fn = JOBS[name]
    df = fn(spark, odd)
    sql = getattr(sys.modules[fn.__module__], name.upper() + "_SQL", None)
    if sql is not None:
        assert_same(df, con, sql)
    else:
        assert df.columns and df.count() > 0
