"""Price-model jobs: split, impute, fit, evaluate, compare, save and score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlot.operators import model_store, pricing
from motorlot.operators.currency import with_dollar_price
from motorlot.operators.least_squares import MODEL_FIELDS, PRODUCTS, fitted_and_judged, judged_models, learning_curve, sums_of_products
from motorlot.operators.listings import current_listings, past_and_new
from motorlot.plans.common import new_table_path, start, table, write_and_read

RETRAINED = "retrained"
OWNER = "motorlot"


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.training_rows(table(spark, folder, "listing_versions"))


def model_store_from_table(spark: SparkSession, folder: str) -> str:
    """A fresh model store holding every model of the ``price_models`` table."""
    root = new_table_path(spark, "model_store")
    model_store.save_models(table(spark, folder, "price_models"), root)
    return root


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Side of every training row, from a seeded hash of its link."""
    start(spark)
    return pricing.with_side(_training_rows(spark, folder)).select("listing_id", "link", "side")


def impute_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of both sides with features filled by training-side means."""
    start(spark)
    rows = pricing.with_side(_training_rows(spark, folder))
    means = pricing.training_means(rows.where(F.col("side") == "train"))
    return pricing.impute(rows, means).select("listing_id", "side", *pricing.FEATURES)


def training_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by the default limit of 100 (by listing id) and their two sides."""
    start(spark)
    kept = pricing.limit_training_rows(_training_rows(spark, folder), 100)
    s = pricing.side(F.col("link"))
    return kept.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(s == "train", 1)).alias("n_train"),
        F.count(F.when(s == "test", 1)).alias("n_test"),
    )


def fit_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit on all labelled current Ukrainian listings, saved by name."""
    start(spark)
    rows = _training_rows(spark, folder)
    model, _ = pricing.fit(rows, RETRAINED, OWNER)
    root = new_table_path(spark, "model_store")
    model_store.save_model(spark, spark.range(1).select(*pricing.model_row(model)), root, RETRAINED)
    saved = model_store.load_model(spark, root, RETRAINED)
    return spark.range(1).select(
        F.lit(saved.n_train).cast("bigint").alias("n_rows"),
        F.lit(saved.intercept).alias("intercept"),
        F.lit(saved.coef_engine_cubic_cm).alias("coef_engine_cubic_cm"),
        F.lit(saved.coef_race_km).alias("coef_race_km"),
        F.lit(saved.coef_year).alias("coef_year"),
    )


def train_model(
    spark: SparkSession,
    folder: str,
    name: str = RETRAINED,
    root: str | None = None,
    limit: int | None = None,
    max_iter: int = 100,
    seed: int = pricing.SPLIT_SEED,
):
    """Train on the training side, evaluate on the test side, save under ``name``.

    ``limit`` keeps that many rows before the split, ``seed`` chooses the split
    and ``max_iter`` bounds the fit.  Returns ``(model, metrics_row, store_root)``.
    """
    rows = pricing.with_side(pricing.limit_training_rows(_training_rows(spark, folder), limit), seed).persist()
    try:
        model, _ = pricing.fit(rows.where(F.col("side") == "train"), name, OWNER, max_iter)
        test = rows.where(F.col("side") == "test")
        m = pricing.metrics(test.withColumn("prediction", pricing.prediction(model))).first()
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("side") == "test", 1)).alias("t")).first()
    finally:
        rows.unpersist()
    root = root or new_table_path(spark, "model_store")
    model_store.save_model(spark, spark.range(1).select(*pricing.model_row(model)), root, name)
    summary = {"n_rows": counts["n"], "n_train": model.n_train, "n_test": counts["t"], "r2": m["r2"], "rmse": m["rmse"]}
    return model, summary, root


def train_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate on the holdout, save by name and write the metrics row."""
    start(spark)
    model, s, root = train_model(spark, folder)
    out = spark.range(1).select(
        F.lit(s["n_rows"]).cast("bigint").alias("n_rows"),
        F.lit(s["n_train"]).cast("bigint").alias("n_train"),
        F.lit(s["n_test"]).cast("bigint").alias("n_test"),
        F.lit(model.mean_engine_cubic_cm).alias("mean_engine_cubic_cm"),
        F.lit(model.mean_race_km).alias("mean_race_km"),
        F.lit(model.mean_year).alias("mean_year"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.coef_engine_cubic_cm).alias("coef_engine_cubic_cm"),
        F.lit(model.coef_race_km).alias("coef_race_km"),
        F.lit(model.coef_year).alias("coef_year"),
        F.lit(s["r2"]).cast("double").alias("r2"),
        F.lit(s["rmse"]).cast("double").alias("rmse"),
    )
    return write_and_read(out, f"{root}_metrics")


def save_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save as 'retrained' in a store seeded with the stored models; read it back."""
    start(spark)
    root = model_store_from_table(spark, folder)
    train_model(spark, folder, RETRAINED, root)
    return model_store.read_model_row(spark, root, RETRAINED)


def price_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every current Ukrainian listing with the default stored model."""
    start(spark)
    root = model_store_from_table(spark, folder)
    model = model_store.load_model(spark, root, model_store.DEFAULT_MODEL)
    cur = current_listings(table(spark, folder, "listing_versions"), ["market", "price_usd", *pricing.FEATURES])
    ua = cur.where(F.col("market") == "ua")
    return pricing.predict_prices(ua, model).select("listing_id", *pricing.FEATURES, "price_usd", "prediction")


def evaluate_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """R squared and RMSE of the default stored model on the holdout side."""
    start(spark)
    root = model_store_from_table(spark, folder)
    model = model_store.load_model(spark, root, model_store.DEFAULT_MODEL)
    test = pricing.with_side(_training_rows(spark, folder)).where(F.col("side") == "test")
    return pricing.metrics(test.withColumn("prediction", pricing.prediction(model)))


def compare_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model on the same holdout, ranked by RMSE then name."""
    start(spark)
    test = pricing.with_side(_training_rows(spark, folder)).where(F.col("side") == "test")
    scored = judged_models(table(spark, folder, "price_models"), test)
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model_name").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).select("model_name", "n_test", "r2", "rmse", "rank")


def price_model_learning_curve(
    spark: SparkSession, folder: str, limits: Sequence[int] | None = None, iterations: int = 100
) -> DataFrame:
    """How well models trained on 100, 1,000 and more rows do on the same holdout."""
    start(spark)
    train, test = pricing.split_train_test(_training_rows(spark, folder))
    curve = learning_curve(train, test, limits, iterations)
    return curve.select("row_limit", "n_train", "n_test", "r2", "rmse")


def price_model_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """A price model of its own for each market, in dollars; saves the models by name and writes their metrics."""
    start(spark)
    columns = ["market", "link", "price_usd", "price_zl", "ingested_at", *pricing.FEATURES]
    current = current_listings(table(spark, folder, "listing_versions"), columns)
    priced = with_dollar_price(current, table(spark, folder, "exchange_rates")).where("price is not null and not isnan(price)")
    sums = sums_of_products(pricing.with_side(priced), ["market", "side"], "price")
    sums = write_and_read(sums, new_table_path(spark, "market_sums"))  # at most sixteen rows for each market
    models = fitted_and_judged(sums.where("side = 'train'"), sums.where("side = 'test'"), ["market"])
    models = write_and_read(models, new_table_path(spark, "market_metrics"))
    named = models.where("n_train > 0").withColumns({"model_name": F.concat(F.lit("market-"), "market"), "owner": F.lit(OWNER), "trained_at": F.current_timestamp()})
    model_store.save_models(named, new_table_path(spark, "model_store"))
    return models.select("market", (F.col("n_train") + F.col("n_test")).alias("n_rows"), "n_train", "n_test", *MODEL_FIELDS, "r2", "rmse")


# The months of the backtest; the first also has all earlier versions, the last all later ones.
MONTHS = ["2024-01-01", "2024-02-01", "2024-03-01"]


def backtest_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models of the store as it stood at the end of a month, judged on the adverts that each later month brought."""
    start(spark)
    sums = sums_of_products(past_and_new(table(spark, folder, "listing_versions"), MONTHS), ["month", "is_new"])
    sums = write_and_read(sums, new_table_path(spark, "month_sums"))  # at most sixteen rows for each month
    month = F.col("month")
    trained, tested = month.alias("trained_month"), month.alias("tested_month")
    days = F.array(*[F.lit(m).cast("date") for m in MONTHS])
    later, earlier = F.filter(days, lambda d: d > month), F.filter(days, lambda d: d < month)
    train = sums.where("not is_new").select(trained, F.explode(later).alias("tested_month"), "missing", *PRODUCTS)
    test = sums.where("is_new").select(F.explode(earlier).alias("trained_month"), tested, "missing", *PRODUCTS)
    pairs = spark.range(1).select(F.explode(days).alias("trained_month")).select("*", F.explode(F.filter(days, lambda d: d > F.col("trained_month"))).alias("tested_month"))
    judged = fitted_and_judged(train, test, ["trained_month", "tested_month"])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_test")]
    return pairs.join(judged, ["trained_month", "tested_month"], "left").select("trained_month", "tested_month", *counts, "r2", "rmse")


_CURRENT_UA_PRICED = """
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
), tr AS (
  SELECT listing_id, link, price_usd, engine_cubic_cm, race_km, year,
         CASE WHEN substr(md5('42:' || link), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS side
  FROM cur WHERE market = 'ua' AND price_usd IS NOT NULL AND NOT isnan(price_usd)
)
"""

TRAIN_TEST_SPLIT_SQL = _CURRENT_UA_PRICED + "SELECT listing_id, link, side FROM tr"

IMPUTE_PRICE_FEATURES_SQL = _CURRENT_UA_PRICED + """
, m AS (
  SELECT avg(CASE WHEN NOT isnan(engine_cubic_cm) THEN engine_cubic_cm END) AS e,
         avg(CASE WHEN NOT isnan(race_km) THEN race_km END) AS r,
         avg(CASE WHEN NOT isnan(year) THEN year END) AS y
  FROM tr WHERE side = 'train'
)
SELECT listing_id, side,
       CASE WHEN engine_cubic_cm IS NULL OR isnan(engine_cubic_cm) THEN m.e ELSE engine_cubic_cm END AS engine_cubic_cm,
       CASE WHEN race_km IS NULL OR isnan(race_km) THEN m.r ELSE race_km END AS race_km,
       CASE WHEN year IS NULL OR isnan(year) THEN m.y ELSE year END AS year
FROM tr, m
"""

TRAINING_ROW_COUNT_SQL = _CURRENT_UA_PRICED + """
, kept AS (SELECT * FROM tr ORDER BY listing_id LIMIT 100)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE side = 'train') AS n_train,
       count(*) FILTER (WHERE side = 'test') AS n_test
FROM kept
"""

_DEFAULT_MODEL = """
, pm AS (SELECT * FROM price_models WHERE model_name = 'trainedModel')
"""

_FILLED = """
       CASE WHEN engine_cubic_cm IS NULL OR isnan(engine_cubic_cm) THEN pm.mean_engine_cubic_cm ELSE engine_cubic_cm END AS fe,
       CASE WHEN race_km IS NULL OR isnan(race_km) THEN pm.mean_race_km ELSE race_km END AS fr,
       CASE WHEN year IS NULL OR isnan(year) THEN pm.mean_year ELSE year END AS fy
"""

PRICE_MODEL_PREDICTIONS_SQL = """
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
)""" + _DEFAULT_MODEL + """
, f AS (SELECT listing_id, price_usd, pm.*, """ + _FILLED + """ FROM cur, pm WHERE market = 'ua')
SELECT listing_id, fe AS engine_cubic_cm, fr AS race_km, fy AS year, price_usd,
       intercept + coef_engine_cubic_cm * fe + coef_race_km * fr + coef_year * fy AS prediction
FROM f
"""

EVALUATE_PRICE_MODEL_SQL = _CURRENT_UA_PRICED + _DEFAULT_MODEL + """
, f AS (SELECT tr.price_usd, pm.*, """ + _FILLED + """ FROM tr, pm WHERE side = 'test')
, p AS (SELECT price_usd, intercept + coef_engine_cubic_cm * fe + coef_race_km * fr + coef_year * fy AS pred FROM f)
SELECT count(*) AS n_test,
       1 - sum((price_usd - pred) ^ 2) / (var_pop(price_usd) * count(*)) AS r2,
       sqrt(sum((price_usd - pred) ^ 2) / count(*)) AS rmse
FROM p
"""

COMPARE_PRICE_MODELS_SQL = _CURRENT_UA_PRICED + """
, f AS (SELECT pm.model_name, tr.price_usd, pm.*, """ + _FILLED.replace("pm.", "pm.") + """ FROM tr, price_models pm WHERE side = 'test')
, p AS (SELECT model_name, price_usd, intercept + coef_engine_cubic_cm * fe + coef_race_km * fr + coef_year * fy AS pred FROM f)
, s AS (SELECT model_name, count(*) AS n_test,
               1 - sum((price_usd - pred) ^ 2) / (var_pop(price_usd) * count(*)) AS r2,
               sqrt(sum((price_usd - pred) ^ 2) / count(*)) AS rmse
        FROM p GROUP BY model_name)
SELECT model_name, n_test, r2, rmse, CAST(row_number() OVER (ORDER BY rmse, model_name) AS INTEGER) AS rank FROM s
"""


def _ols_sql(rows: str) -> str:
    """Least squares of price on three filled features by Cramer's rule on covariances.

    ``rows`` is a query with columns ``p, e, r, y`` (price and filled features).
    """
    return f"""
, d AS ({rows})
, c AS (
  SELECT count(*) AS n, avg(p) AS mp, avg(e) AS me, avg(r) AS mr, avg(y) AS my,
         covar_pop(e, e) AS a11, covar_pop(e, r) AS a12, covar_pop(e, y) AS a13,
         covar_pop(r, r) AS a22, covar_pop(r, y) AS a23, covar_pop(y, y) AS a33,
         covar_pop(e, p) AS c1, covar_pop(r, p) AS c2, covar_pop(y, p) AS c3
  FROM d
), k AS (
  SELECT *,
    a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
    c1 * (a22 * a33 - a23 * a23) - a12 * (c2 * a33 - a23 * c3) + a13 * (c2 * a23 - a22 * c3) AS d1,
    a11 * (c2 * a33 - a23 * c3) - c1 * (a12 * a33 - a23 * a13) + a13 * (a12 * c3 - c2 * a13) AS d2,
    a11 * (a22 * c3 - c2 * a23) - a12 * (a12 * c3 - c2 * a13) + c1 * (a12 * a23 - a22 * a13) AS d3
  FROM c
), b AS (
  SELECT n, me, mr, my, d1 / det AS be, d2 / det AS br, d3 / det AS byr,
         mp - (d1 / det) * me - (d2 / det) * mr - (d3 / det) * my AS b0
  FROM k
)
"""


_MEANS_OF_TRAIN = """
, m AS (
  SELECT avg(CASE WHEN NOT isnan(engine_cubic_cm) THEN engine_cubic_cm END) AS e,
         avg(CASE WHEN NOT isnan(race_km) THEN race_km END) AS r,
         avg(CASE WHEN NOT isnan(year) THEN year END) AS y
  FROM tr WHERE side IN ({sides})
)
"""

_FILLED_ROWS = """
  SELECT price_usd AS p,
         CASE WHEN engine_cubic_cm IS NULL OR isnan(engine_cubic_cm) THEN m.e ELSE engine_cubic_cm END AS e,
         CASE WHEN race_km IS NULL OR isnan(race_km) THEN m.r ELSE race_km END AS r,
         CASE WHEN year IS NULL OR isnan(year) THEN m.y ELSE year END AS y
  FROM tr, m WHERE side IN ({sides})
"""

FIT_PRICE_REGRESSION_SQL = (
    _CURRENT_UA_PRICED
    + _MEANS_OF_TRAIN.format(sides="'train', 'test'")
    + _ols_sql(_FILLED_ROWS.format(sides="'train', 'test'"))
    + """
SELECT n AS n_rows, b0 AS intercept, be AS coef_engine_cubic_cm, br AS coef_race_km, byr AS coef_year FROM b
"""
)

TRAIN_PRICE_MODEL_SQL = (
    _CURRENT_UA_PRICED
    + _MEANS_OF_TRAIN.format(sides="'train'")
    + _ols_sql(_FILLED_ROWS.format(sides="'train'"))
    + """
, t AS (
  SELECT tr.price_usd AS p,
         b0 + be * (CASE WHEN engine_cubic_cm IS NULL OR isnan(engine_cubic_cm) THEN m.e ELSE engine_cubic_cm END)
            + br * (CASE WHEN race_km IS NULL OR isnan(race_km) THEN m.r ELSE race_km END)
            + byr * (CASE WHEN year IS NULL OR isnan(year) THEN m.y ELSE year END) AS pred
  FROM tr, m, b WHERE side = 'test'
), ev AS (
  SELECT count(*) AS n_test,
         1 - sum((p - pred) ^ 2) / (var_pop(p) * count(*)) AS r2,
         sqrt(sum((p - pred) ^ 2) / count(*)) AS rmse
  FROM t
)
SELECT (SELECT count(*) FROM tr) AS n_rows, b.n AS n_train, ev.n_test,
       m.e AS mean_engine_cubic_cm, m.r AS mean_race_km, m.y AS mean_year,
       b0 AS intercept, be AS coef_engine_cubic_cm, br AS coef_race_km, byr AS coef_year, ev.r2, ev.rmse
FROM b, m, ev
"""
)
