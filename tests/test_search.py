"""Search predicates, periods and the flagship plan."""

from __future__ import annotations

from datetime import datetime


from motorlot.functions.time import period_start, utc
from motorlot.operators.live import LiveFilterSpec, floor_measures, live_filter

VERSION_DDL = (
    "listing_id string, seq long, market string, link string, title string, message string, category string, "
    "model string, year double, race_km double, engine_cubic_cm double, price_usd double, price_zl double, "
    "published timestamp, updated timestamp, ingested_at timestamp, tags array<string>"
)


def _version(spark, rows):
    # Made-up adverts for the test.
    full = []
    for i, r in enumerate(rows):
        base = dict(listing_id=f"id{i}", seq=i, market="ua", link=f"https://example.test/ad/{i}", title="t", message="m",
                    category="Opel", model="Astra", year=2010.0, race_km=1.0, engine_cubic_cm=1.0, price_usd=1000.0,
                    price_zl=None, published=datetime(2024, 3, 15), updated=None, ingested_at=datetime(2024, 3, 15), tags=[])
        base.update(r)
        full.append(tuple(base[k.split()[0]] for k in VERSION_DDL.split(", ")))
    return spark.createDataFrame(full, VERSION_DDL)


def _links(df):
    return sorted(r.link for r in df.collect())


def test_month_arithmetic_clamps_to_month_end(spark):
    row = spark.range(1).select(
        period_start(utc("2024-03-31 10:00:00"), 1, "MONTHS").alias("m"),
        period_start(utc("2024-03-31 10:00:00"), 2, "WEEKS").alias("w"),
        period_start(utc("2024-03-31 10:00:00"), 3, "DAYS").alias("d"),
    ).first()
    assert row.m == datetime(2024, 2, 29, 10)
    assert row.w == datetime(2024, 3, 17, 10)
    assert row.d == datetime(2024, 3, 28, 10)


def test_live_filter_excludes_exact_names_and_keeps_nulls(spark):
    scored = spark.createDataFrame(
        [(1, "ВАЗ", "x", 2010.0, 100.0), (2, "ваз", "x", 2010.0, 100.0), (3, None, "x", 2010.0, 100.0),
         (4, "ГАЗ", None, 2010.0, 100.0), (5, "Opel", "Lanos", 2010.0, 100.0)],
        "seq long, category string, model string, year double, price_usd double",
    )
    spec = LiveFilterSpec(exclude_brands=" ВАЗ ,ГАЗ,, ", exclude_models="Lanos")
    assert sorted(r.seq for r in live_filter(scored, spec).collect()) == [2, 3]


def test_floor_measures(spark):
    df = spark.createDataFrame([(-0.5, None, float("nan"), 1.9)], "race_km double, engine_cubic_cm double, price_usd double, prediction double")
    r = floor_measures(df).first()
    assert (r.race_km, r.engine_cubic_cm, r.price_usd, r.prediction) == (-1, None, None, 1)


def test_flagship_plan_is_a_bounded_top_k_without_python(spark, sf001):
    from motorlot.plans.search import search_listings

    plan = search_listings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
    # Of all listings only the largest arrival key is aggregated; whole rows only of those that match.
    assert "partial_max(seq" in plan and "partial_max_by" in plan


def test_bulk_searches_join_on_keys(spark, sf001):
    from motorlot.plans.saved import lookup_and_search, run_saved_searches, run_search_requests

    for job in (run_saved_searches, run_search_requests, lookup_and_search):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
        assert "HashJoin" in plan or "SortMergeJoin" in plan, job.__name__
