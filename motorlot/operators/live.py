"""The live viewer: exclusion filter, rounded-down measures, retained tail.

The same stateless expressions serve the scored table in batch and the
scored stream, so a viewer's filtered tail equals the filtered table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import no_nan, split_list
from motorlot.operators.search import in_range

FLOORED = ["race_km", "engine_cubic_cm", "price_usd", "prediction"]


@dataclass(frozen=True)
class LiveFilterSpec:
    """A viewer's filter: comma lists of brands and models to hide, two windows.

    Exclusions compare exactly (case-sensitive); rows without a brand or
    model are kept.  ``None`` everywhere passes every row.
    """

    exclude_brands: str | None = None
    exclude_models: str | None = None
    year_from: float | None = None
    year_to: float | None = None
    price_from: float | None = None
    price_to: float | None = None


def _not_excluded(col: Column, csv: str | None) -> Column:
    if csv is None:
        return F.lit(True)
    excluded = split_list(F.lit(csv))
    return col.isNull() | ~F.array_contains(excluded, col)


def exclude_brands(csv: str | None) -> Column:
    """Drop exact (case-sensitive) brand matches; rows without a brand stay."""
    return _not_excluded(F.col("category"), csv)


def exclude_models(csv: str | None) -> Column:
    """Drop exact model matches; rows without a model stay."""
    return _not_excluded(F.col("model"), csv)


def live_condition(spec: LiveFilterSpec) -> Column:
    cond = _not_excluded(F.col("category"), spec.exclude_brands) & _not_excluded(F.col("model"), spec.exclude_models)
    if spec.year_from is not None or spec.year_to is not None:
        cond = cond & in_range(F.col("year"), spec.year_from, spec.year_to)
    if spec.price_from is not None or spec.price_to is not None:
        cond = cond & in_range(F.col("price_usd"), spec.price_from, spec.price_to)
    return cond


def live_filter(scored: DataFrame, spec: LiveFilterSpec) -> DataFrame:
    return scored.where(live_condition(spec))


def floor_measures(scored: DataFrame) -> DataFrame:
    """Mileage, engine, price and prediction rounded down; NaN shown as missing."""
    return scored.withColumns({c: F.floor(no_nan(F.col(c))).cast("bigint") for c in FLOORED})


def retain_recent(scored: DataFrame, n: int = 1000, order: str = "seq") -> DataFrame:
    """The ``n`` most recent inserts (a cap in rows)."""
    return scored.orderBy(F.col(order).desc()).limit(n)
