"""Price model: split, imputation, least squares, metrics and the model store."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlot.operators import pricing


def _versions(spark, folder):
    return spark.read.parquet(os.path.join(folder, "listing_versions.parquet"))


def test_split_is_independent_of_partitioning(spark, sf001):
    rows = pricing.training_rows(_versions(spark, sf001))
    a = {(r.listing_id, r.side) for r in pricing.with_side(rows).select("listing_id", "side").collect()}
    b = {(r.listing_id, r.side) for r in pricing.with_side(rows.repartition(3)).select("listing_id", "side").collect()}
    assert a == b
    sides = {s for _, s in a}
    assert sides == {"train", "test"}
    assert len({i for i, _ in a}) == len(a)


def test_imputation_uses_training_means(spark):
    df = spark.createDataFrame(
        [("a", 2000.0, 1.0, 1.0), ("b", 2005.0, 1.0, 1.0), ("c", None, 1.0, 1.0)],
        "listing_id string, year double, race_km double, engine_cubic_cm double",
    )
    means = pricing.training_means(df)
    assert means["year"] == 2002.5
    holdout = spark.createDataFrame([("d", None, float("nan"), 2.0)], "listing_id string, year double, race_km double, engine_cubic_cm double")
    r = pricing.impute(holdout, means).first()
    assert (r.year, r.race_km, r.engine_cubic_cm) == (2002.5, 1.0, 2.0)


def test_fit_matches_least_squares_on_collected_rows(spark, sf001):
    rows = pricing.training_rows(_versions(spark, sf001))
    model, _ = pricing.fit(rows, "m")
    pdf = rows.select(*pricing.FEATURES, "price_usd").toPandas()
    for f in pricing.FEATURES:
        pdf[f] = pdf[f].fillna(pdf[f].mean())
    x = np.column_stack([np.ones(len(pdf)), pdf[pricing.FEATURES].to_numpy()])
    beta = np.linalg.lstsq(x, pdf["price_usd"].to_numpy(), rcond=None)[0]
    got = [model.intercept, model.coef_engine_cubic_cm, model.coef_race_km, model.coef_year]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-6)
    assert model.n_train == len(pdf)


def test_feature_missing_everywhere_is_an_error(spark):
    df = spark.createDataFrame([(1.0, None, 2.0, 3.0), (2.0, None, 3.0, 5.0)], "engine_cubic_cm double, race_km double, year double, price_usd double")
    with pytest.raises(ValueError, match="race_km"):
        pricing.fit(df, "m")


def test_metrics_are_null_without_rows(spark):
    empty = spark.createDataFrame([], "price_usd double, prediction double")
    r = pricing.metrics(empty).first()
    assert r.n_test == 0 and r.r2 is None and r.rmse is None


def test_every_stored_model_is_ranked(spark, sf001):
    from motorlot.plans.pricing import compare_price_models

    out = compare_price_models(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    assert all(out[i].rmse <= out[i + 1].rmse for i in range(len(out) - 1))
    assert out[0].n_test > 0 and F is not None


def test_metric_expressions_agree_with_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (4.0, 3.0)], "price_usd double, prediction double")
    row = df.agg(pricing.evaluate_r2(df).alias("r2"), pricing.evaluate_rmse(df).alias("rmse")).first()
    m = pricing.metrics(df).first()
    assert abs(row.r2 - m.r2) < 1e-12 and abs(row.rmse - m.rmse) < 1e-12


def test_training_takes_a_limit_and_a_seed(spark, sf001):
    from motorlot.plans.pricing import train_model

    counts = [train_model(spark, sf001, limit=200, max_iter=10, seed=seed)[1] for seed in (1, 1, 2)]
    assert all(c["n_rows"] == 200 and c["n_test"] > 0 for c in counts)
    assert counts[0] == counts[1] != counts[2]
