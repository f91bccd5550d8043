"""Price models fitted and judged from sums of products.

All that a least-squares fit and its error need are the sums of products of the
features and the price.  Such sums add up, so one pass over the listings gives them
for any number of groups, and groups can be joined without reading a row again.
They are kept apart by which features are missing; a missing feature then counts as
whatever mean a model fills it with.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import no_nan
from motorlot.operators.ingest import number_rows
from motorlot.operators.pricing import FEATURES, LABEL

# Groups are fitted in Python workers, which needn't have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values are taken from these typical ones, so that squares of large numbers don't drown small differences.
TYPICAL = {"engine_cubic_cm": 2000.0, "race_km": 150_000.0, "year": 2010.0, LABEL: 10_000.0}
TERMS = list(combinations_with_replacement(range(len(FEATURES) + 2), 2))  # of 1, the features and the price
PRODUCTS = [f"sum_{a}_{b}" for a, b in TERMS]

MODEL_FIELDS = [*[f"mean_{f}" for f in FEATURES], "intercept", *[f"coef_{f}" for f in FEATURES]]
REPORT = f"n_train long, n_test long, {', '.join(f'{c} double' for c in MODEL_FIELDS)}, r2 double, rmse double"


def sums_of_products(rows: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """``by``, ``missing`` (a bit for each feature) and the sums; rows need a ``label`` that is neither NULL nor NaN."""
    values = [no_nan(F.col(f).cast("double")) for f in FEATURES]
    missing = sum((F.when(v.isNull(), 1 << k).otherwise(0) for k, v in enumerate(values)), F.lit(0))
    shifted = [F.coalesce(v - TYPICAL[f], F.lit(0.0)) for f, v in zip(FEATURES, values, strict=True)]
    terms = [t.alias(f"_{k}") for k, t in enumerate([F.lit(1.0), *shifted, F.col(label) - TYPICAL[LABEL]])]
    sums = [F.sum(F.col(f"_{a}") * F.col(f"_{b}")).alias(name) for (a, b), name in zip(TERMS, PRODUCTS, strict=True)]
    return rows.select(*by, missing.alias("missing"), *terms).groupBy(*by, "missing").agg(*sums)


def _filled(sums: pd.DataFrame, means: np.ndarray) -> np.ndarray:
    """The matrix of all products once missing features have the given means."""
    total = np.zeros((len(FEATURES) + 2, len(FEATURES) + 2))
    for missing, *products in sums[["missing", *PRODUCTS]].itertuples(index=False):
        part, fill = np.zeros_like(total), np.eye(len(total))
        for (a, b), value in zip(TERMS, products, strict=True):
            part[a, b] = part[b, a] = value
        for k, mean in enumerate(means, 1):
            if int(missing) >> (k - 1) & 1:
                fill[k] = 0
                fill[k, 0] = mean
        total += fill @ part @ fill.T
    return total


def _solve(a: np.ndarray, b: np.ndarray, iterations: int) -> np.ndarray:
    """Solve ``a x = b`` by conjugate gradients; dependent columns share their weight."""
    x, rest = np.zeros(len(b)), b.copy()
    step, size = rest.copy(), rest @ rest
    for _ in range(iterations):
        along = a @ step
        if size <= 1e-28 * (b @ b) or step @ along <= 0:
            break
        x += size / (step @ along) * step
        rest = b - a @ x
        size, before = rest @ rest, size
        step = rest + size / before * step
    return x


def _errors(test: pd.DataFrame, means: np.ndarray, constant: float, weights: np.ndarray) -> tuple[float | None, float | None]:
    """R squared and root mean squared error of a model over the rows behind the sums; None without rows."""
    count = test[PRODUCTS[0]].sum()
    if not count:
        return None, None
    judged = _filled(test, means)
    error = np.array([-constant, *-weights, 1.0])
    squares = max(error @ judged @ error, 0.0)
    around_mean = judged[-1, -1] - judged[0, -1] ** 2 / count
    return 1 - squares / around_mean if around_mean > 0 else None, (squares / count) ** 0.5


def _report(train: pd.DataFrame, test: pd.DataFrame, iterations: int) -> list:
    """The values of ``REPORT`` for one group."""
    missing = train["missing"].astype(int).to_numpy()
    counts = np.array([train[PRODUCTS[0]][missing >> k & 1 == 0].sum() for k in range(len(FEATURES))])
    totals = np.array([train[f"sum_0_{k}"].sum() for k in range(1, len(FEATURES) + 1)])
    known = counts > 0
    means = np.divide(totals, counts, out=np.zeros(len(FEATURES)), where=known)
    n_train, n_test = (int(round(side[PRODUCTS[0]].sum())) for side in (train, test))
    if not n_train:
        return [0, n_test, *[None] * (len(MODEL_FIELDS) + 2)]

    products = _filled(train, means) / n_train
    centre = products[0, 1:]
    spread = products[1:, 1:] - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    used = known & (scale > 0)
    weights = np.zeros(len(FEATURES))
    within = spread[:-1, :-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
    weights[used] = _solve(within, spread[:-1, -1][used] / scale[used], iterations) / scale[used]
    constant = centre[-1] - weights @ means

    typical = np.array([TYPICAL[f] for f in FEATURES])
    r2, rmse = _errors(test, means, constant, weights)
    stated = [[float(v) if k else None for v, k in zip(values, known, strict=True)] for values in (means + typical, weights)]
    return [n_train, n_test, *stated[0], float(constant + TYPICAL[LABEL] - weights @ typical), *stated[1], r2, rmse]


def fitted_and_judged(train: DataFrame, test: DataFrame, by: Sequence[str], iterations: int = 100) -> DataFrame:
    """One model for each group of ``by``, fitted on the sums ``train`` and judged on ``test``.

    Missing features have the means of the training rows.  A feature that no training
    row has is left out: its mean and coefficient are NULL.  Without training rows
    the model is NULL, and so are ``r2`` and ``rmse`` then or without test rows.
    """

    def report(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        values = _report(sums[~sums["judged"]], sums[sums["judged"]], iterations)
        return pd.DataFrame([[*key, *values]], columns=names).astype(object)

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in train.select(*by).schema)}, {REPORT}"
    names = [part.split()[0] for part in schema.split(", ")]
    sides = train.withColumn("judged", F.lit(False)).unionByName(test.withColumn("judged", F.lit(True)))
    return sides.groupBy(*by).applyInPandas(report, schema)


def judged_models(models: DataFrame, test: DataFrame) -> DataFrame:
    """``model_name``, ``n_test``, ``r2``, ``rmse`` of each stored model over the rows ``test``.

    The rows are read once, however many models there are.
    """
    sums = sums_of_products(test, []).toPandas()  # at most eight rows
    n_test, typical = int(round(sums[PRODUCTS[0]].sum())), np.array([TYPICAL[f] for f in FEATURES])
    fields = [*[f"coef_{f}" for f in FEATURES], *[f"mean_{f}" for f in FEATURES]]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, intercept, *values in batch[["model_name", "intercept", *fields]].itertuples(index=False):
                weights, means = np.split(np.nan_to_num(np.array(values, float)), 2)  # a feature that a model leaves out has neither
                constant = intercept + weights @ typical - TYPICAL[LABEL]
                rows.append([name, n_test, *_errors(sums, means - typical, constant, weights)])
            yield pd.DataFrame(rows, columns=["model_name", "n_test", "r2", "rmse"]).astype(object)

    return models.mapInPandas(judge, "model_name string, n_test long, r2 double, rmse double")


def learning_curve(train: DataFrame, test: DataFrame, limits: Sequence[int] | None = None, iterations: int = 100) -> DataFrame:
    """Models fitted on the first ``row_limit`` training rows by ``listing_id``, all judged on the whole test side.

    By default the limits are 100, 1,000 and so on, up to the first that covers all
    training rows.  Each row is read once: it counts towards the smallest limit that
    it is within, and the sums of smaller limits are added to those of larger ones.
    """
    spark = train.sparkSession
    steps = sorted(limits or [100 * 10**k for k in range(17)])
    numbered = number_rows(train.select("listing_id", LABEL, *FEATURES), ["listing_id"], 1, name="place")
    step = F.size(F.filter(F.array(*map(F.lit, steps)), lambda limit: limit < F.col("place")))
    sums = sums_of_products(numbered.withColumn("step", step), ["step"])
    sums = spark.createDataFrame(sums.collect(), sums.schema)  # at most eight rows for each limit
    last = len(steps) - 1 if limits else sums.agg(F.max("step")).first()[0] or 0

    def reaching(first: int | str) -> Column:
        onward = F.filter(F.sequence(F.lit(0), F.lit(last)), lambda k: k >= (F.col(first) if isinstance(first, str) else first))
        return F.explode(F.transform(onward, lambda k: F.get(F.array(*[F.lit(s).cast("long") for s in steps]), k))).alias("row_limit")

    fitted_on = sums.select(reaching("step"), "missing", *PRODUCTS)
    judged_on = sums_of_products(test, []).select(reaching(0), "missing", *PRODUCTS)
    return fitted_and_judged(fitted_on, judged_on, ["row_limit"], iterations)
