"""Linear price model: training rows, hash split, imputation, fit, metrics.

A price model is a small parameter row (the layout of the model store):
intercept, one coefficient per feature and the training means that fill
missing features.  Training uses Spark ML (``Imputer``, ``VectorAssembler``,
``LinearRegression`` with the normal-equation solver, no regularisation),
which aggregates the 3x3 normal equations across the cluster in one pass.
Scoring with a parameter row is a plain Column expression, so batch and
stream scoring stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import no_nan
from motorlot.operators.listings import current_listings

FEATURES = ["engine_cubic_cm", "race_km", "year"]
LABEL = "price_usd"

# Split rule: a row trains when the first four hex digits of md5('<seed>:<link>')
# sort below this cut, about 80% of rows.
SPLIT_SEED = 42
SPLIT_CUT = "cccd"


@dataclass(frozen=True)
class PriceModel:
    """Parameters of a fitted price model (one row of the model store)."""

    model_name: str
    owner: str | None
    intercept: float
    coef_engine_cubic_cm: float
    coef_race_km: float
    coef_year: float
    mean_engine_cubic_cm: float
    mean_race_km: float
    mean_year: float
    n_train: int | None = None

    def coefficient(self, feature: str) -> float:
        return getattr(self, f"coef_{feature}")

    def mean(self, feature: str) -> float:
        return getattr(self, f"mean_{feature}")


def filled(feature: str, mean: Column | float) -> Column:
    """A feature with NULL or NaN replaced by the given mean."""
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    return F.coalesce(no_nan(F.col(feature)), mean)


def prediction(model: PriceModel) -> Column:
    """``intercept + sum(coef * filled feature)`` for one model."""
    expr = F.lit(float(model.intercept))
    for f in FEATURES:
        expr = expr + F.lit(float(model.coefficient(f))) * filled(f, model.mean(f))
    return expr


def score(df: DataFrame, model: PriceModel) -> DataFrame:
    """Fill the three features in place and add ``prediction``; price is not filled."""
    out = df.withColumn("prediction", prediction(model))
    for f in FEATURES:
        out = out.withColumn(f, filled(f, model.mean(f)))
    return out


def training_rows(versions: DataFrame) -> DataFrame:
    """Current Ukrainian listings with a usable price (neither NULL nor NaN)."""
    cur = current_listings(versions, ["market", "link", LABEL, *FEATURES])
    price = F.col(LABEL)
    return cur.where((F.col("market") == "ua") & price.isNotNull() & ~F.isnan(price)).drop("market")


def side(link: Column, seed: int = SPLIT_SEED, cut: str = SPLIT_CUT) -> Column:
    """'train' or 'test' from a seeded hash of the link alone.

    The side depends only on the link, never on partitioning, order or
    reruns, unlike ``randomSplit``.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), link)), 1, 4)
    return F.when(h < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def with_side(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return rows.withColumn("side", side(F.col("link"), seed))


def training_means(train: DataFrame) -> dict[str, float | None]:
    """Means of each feature over rows where it is present (one aggregation)."""
    row = train.agg(*[F.avg(no_nan(F.col(f))).alias(f) for f in FEATURES]).first()
    return {f: row[f] for f in FEATURES}


def impute(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    out = df
    for f in FEATURES:
        out = out.withColumn(f, filled(f, F.lit(means[f]).cast("double")))
    return out


def price_pipeline(max_iter: int = 100) -> Pipeline:
    """Impute features in place, assemble them and fit least squares."""
    return Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=FEATURES, strategy="mean"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(
                featuresCol="features",
                labelCol=LABEL,
                predictionCol="prediction",
                solver="normal",
                regParam=0.0,
                elasticNetParam=0.0,
                fitIntercept=True,
                standardization=False,
                maxIter=max_iter,
            ),
        ]
    )


def fit(train: DataFrame, name: str, owner: str | None = None, max_iter: int = 100) -> tuple[PriceModel, PipelineModel]:
    """Fit the price model on training rows; a feature missing everywhere is an error."""
    rows = train.select(*FEATURES, LABEL).persist()
    try:
        counts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count(no_nan(F.col(f))).alias(f) for f in FEATURES]).first()
        if counts["n"] == 0:
            raise ValueError("no training rows: every current listing lacks a usable price")
        empty = [f for f in FEATURES if counts[f] == 0]
        if empty:
            raise ValueError(f"feature(s) missing on every training row: {', '.join(empty)}")
        pipeline_model = price_pipeline(max_iter).fit(rows)
    finally:
        rows.unpersist()
    imputer, _, lr = pipeline_model.stages
    means = imputer.surrogateDF.first()
    coef = lr.coefficients.toArray()
    model = PriceModel(
        model_name=name,
        owner=owner,
        intercept=float(lr.intercept),
        coef_engine_cubic_cm=float(coef[0]),
        coef_race_km=float(coef[1]),
        coef_year=float(coef[2]),
        mean_engine_cubic_cm=float(means[FEATURES[0]]),
        mean_race_km=float(means[FEATURES[1]]),
        mean_year=float(means[FEATURES[2]]),
        n_train=int(counts["n"]),
    )
    return model, pipeline_model


def metrics(scored: DataFrame, label: str = LABEL, pred: str = "prediction") -> DataFrame:
    """One row: ``n_test``, ``r2 = 1 - SSE/SST`` and ``rmse = sqrt(SSE/n)``; NULL when empty."""
    err2 = F.pow(F.col(label) - F.col(pred), 2)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err2).alias("sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "n_test",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n_test").cast("double"))).alias("rmse"),
    )


def model_row(model: PriceModel, trained_at: Column | None = None) -> list[Column]:
    """Columns of the model-store layout for one model."""
    return [
        F.lit(model.model_name).alias("model_name"),
        F.lit(model.owner).cast("string").alias("owner"),
        (trained_at if trained_at is not None else F.current_timestamp()).alias("trained_at"),
        F.lit(model.n_train).cast("bigint").alias("n_train"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.coef_engine_cubic_cm).alias("coef_engine_cubic_cm"),
        F.lit(model.coef_race_km).alias("coef_race_km"),
        F.lit(model.coef_year).alias("coef_year"),
        F.lit(model.mean_engine_cubic_cm).alias("mean_engine_cubic_cm"),
        F.lit(model.mean_race_km).alias("mean_race_km"),
        F.lit(model.mean_year).alias("mean_year"),
    ]


def training_frame(listings: DataFrame) -> DataFrame:
    """The seven training columns, price renamed to ``label``."""
    return listings.select("category", F.col(LABEL).alias("label"), *FEATURES, "model", "published")


def limit_training_rows(rows: DataFrame, n: int | None = 100, order: str = "listing_id") -> DataFrame:
    """The first ``n`` rows by ``order`` (a repeatable limit); ``None`` keeps all."""
    return rows if n is None else rows.orderBy(order).limit(n)


def split_train_test(rows: DataFrame, seed: int = SPLIT_SEED, cut: str = SPLIT_CUT) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` by the seeded link hash; both sides depend only on the link."""
    s = side(F.col("link"), seed, cut)
    return rows.where(s == "train"), rows.where(s == "test")


def predict_prices(df: DataFrame, model: PriceModel | PipelineModel) -> DataFrame:
    """Add ``prediction``: a parameter model fills features in place; a fitted
    Spark ML pipeline is applied as is and its feature vector dropped."""
    if isinstance(model, PriceModel):
        return score(df, model)
    return model.transform(df).drop("features")


def evaluate_r2(scored: DataFrame) -> Column:
    """Aggregate expression for holdout R squared (``1 - SSE/SST``)."""
    err2 = F.pow(F.col(LABEL) - F.col("prediction"), 2)
    return F.lit(1.0) - F.try_divide(F.sum(err2), F.var_pop(F.col(LABEL)) * F.count(F.lit(1)))


def evaluate_rmse(scored: DataFrame) -> Column:
    """Aggregate expression for holdout root mean squared error."""
    err2 = F.pow(F.col(LABEL) - F.col("prediction"), 2)
    return F.sqrt(F.try_divide(F.sum(err2), F.count(F.lit(1)).cast("double")))
