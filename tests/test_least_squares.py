"""Models from sums of products against numpy fits on the rows themselves."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest

from motorlot.operators.least_squares import MODEL_FIELDS, fitted_and_judged, learning_curve, sums_of_products
from motorlot.operators.pricing import FEATURES
from motorlot.plans import pricing as jobs
from tests.compare import duck

SCHEMA = "side string, kind string, listing_id string, price_usd double, engine_cubic_cm double, race_km double, year double"


def _plain(train: list[dict], test: list[dict]) -> dict:
    """Means, coefficients and errors of a least-squares fit with missing features filled by means."""

    def known(row, f):
        return row[f] is not None and not math.isnan(row[f])

    means = {f: np.mean([r[f] for r in train if known(r, f)]) for f in FEATURES if any(known(r, f) for r in train)}

    def matrix(rows):
        return np.array([[1.0, *[r[f] if known(r, f) else means[f] for f in means]] for r in rows])

    prices = np.array([r["price_usd"] for r in test])
    middle = matrix(train).mean(axis=0) * ([0] + [1] * len(means))
    weights = np.linalg.lstsq(matrix(train) - middle, np.array([r["price_usd"] for r in train]), rcond=None)[0]
    weights[0] -= weights[1:] @ middle[1:]
    errors = prices - matrix(test) @ weights
    coefficients = dict(zip(means, weights[1:], strict=True))
    squares = errors @ errors
    return {
        "intercept": weights[0], "r2": 1 - squares / ((prices - prices.mean()) ** 2).sum(), "rmse": math.sqrt(squares / len(test)),
        **{f"mean_{f}": means.get(f) for f in FEATURES}, **{f"coef_{f}": coefficients.get(f) for f in FEATURES},
    }


def _rows(seed: int, count: int, engine: bool = True) -> list[dict]:
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(count):
        values = rng.normal(1600, 300), rng.normal(150_000, 60_000), float(rng.integers(1995, 2024))
        price = 400 * (values[2] - 1990) - 0.02 * values[1] + 2 * values[0] + rng.normal(0, 500)
        hidden = [rng.choice([v, None, math.nan], p=[0.8, 0.1, 0.1]) for v in values]
        rows.append({"price_usd": price, **dict(zip(FEATURES, hidden, strict=True))})
    return rows if engine else [{**r, "engine_cubic_cm": None} for r in rows]


def _same(found: dict, want: dict) -> None:
    assert all(found[k] is None if v is None else found[k] == pytest.approx(v, rel=1e-6) for k, v in want.items()), (found, want)


def test_groups_match_numpy(spark):
    """The second group states no engine size; the third has nothing to train on, the fourth nothing to judge."""
    sides = {("train", "a"): _rows(1, 200), ("test", "a"): _rows(2, 50), ("train", "b"): _rows(3, 80, False), ("test", "b"): _rows(4, 20), ("test", "c"): _rows(5, 5), ("train", "d"): _rows(6, 30)}
    table = spark.createDataFrame([(*key, "", *(r[c] for c in ("price_usd", *FEATURES))) for key, rows in sides.items() for r in rows], SCHEMA)
    sums = sums_of_products(table, ["kind", "side"])
    found = {r.kind: r.asDict() for r in fitted_and_judged(sums.where("side = 'train'"), sums.where("side = 'test'"), ["kind"]).collect()}
    for kind in "ab":
        _same(found[kind], _plain(sides["train", kind], sides["test", kind]))
    assert (found["c"]["n_train"], found["c"]["n_test"]) == (0, 5) and {found["c"][c] for c in (*MODEL_FIELDS, "r2", "rmse")} == {None}
    assert found["d"]["intercept"] is not None and found["d"]["r2"] is found["d"]["rmse"] is None


def test_each_limit_matches_numpy(spark):
    train, test = _rows(7, 150), _rows(8, 40)
    both = spark.createDataFrame([(side, "", f"{k:04d}", *(r[c] for c in ("price_usd", *FEATURES))) for side, rows in (("train", train), ("test", test)) for k, r in enumerate(rows)], SCHEMA)
    for limits, expected in ((None, [100, 1000]), ([20, 70, 5000], [20, 70, 5000])):
        curve = {r.row_limit: r.asDict() for r in learning_curve(both.where("side = 'train'"), both.where("side = 'test'"), limits).collect()}
        assert sorted(curve) == expected
        for limit, found in curve.items():
            assert found["n_train"] == min(limit, 150)
            _same(found, _plain(train[:limit], test))
    one_step = learning_curve(both.where("side = 'train'"), both.where("side = 'test'"), [150], iterations=1).first()
    assert one_step.rmse != pytest.approx(curve[5000]["rmse"])


def test_curve_and_market_models_agree_with_the_trainer(spark, sf001):
    trained = jobs.train_price_model(spark, sf001).first().asDict()
    last = jobs.price_model_learning_curve(spark, sf001).orderBy("row_limit").collect()[-1].asDict()
    _same(last, {c: trained[c] for c in ("n_train", "n_test", "r2", "rmse")})
    markets = {r.market: r.asDict() for r in jobs.price_model_by_market(spark, sf001).collect()}
    _same(markets["ua"], trained)
    assert markets["pl"]["coef_engine_cubic_cm"] is markets["pl"]["mean_engine_cubic_cm"] is None and markets["pl"]["r2"] > 0


def test_polish_model_matches_numpy(spark, sf001):
    rows = duck(sf001).execute("""
        WITH cur AS (FROM listing_versions QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1)
        SELECT substr(md5('42:' || link), 1, 4) < 'cccd' AS trains, engine_cubic_cm, race_km, year,
               price_zl * (SELECT arg_max(usd_rate, day) FROM exchange_rates WHERE currency = 'PLN' AND day <= CAST(cur.ingested_at AS DATE)) AS price_usd
        FROM cur WHERE market = 'pl' AND price_zl IS NOT NULL AND NOT isnan(price_zl)""").to_arrow_table().to_pylist()
    found = next(r.asDict() for r in jobs.price_model_by_market(spark, sf001).collect() if r.market == "pl")
    _same(found, _plain([r for r in rows if r["trains"]], [r for r in rows if not r["trains"]]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_matches_numpy(spark, folder, request):
    path = request.getfixturevalue(folder)
    versions = duck(path).execute("SELECT DISTINCT ON (seq) * FROM listing_versions ORDER BY seq").to_arrow_table().to_pylist()
    ends = {date(2024, 1, 1): datetime(2024, 2, 1), date(2024, 2, 1): datetime(2024, 3, 1), date(2024, 3, 1): datetime(2100, 1, 1)}
    stood, came = {}, {m: {} for m in ends}
    for month, end in ends.items():
        stood[month] = {v["listing_id"]: v for v in versions if v["ingested_at"].replace(tzinfo=None) < end}
    for v in reversed(versions):
        month = next(m for m, end in ends.items() if v["ingested_at"].replace(tzinfo=None) < end)
        for m in ends:
            came[m].pop(v["listing_id"], None)
        came[month][v["listing_id"]] = v

    def usable(rows):
        return [v for v in rows.values() if v["market"] == "ua" and v["price_usd"] is not None and not math.isnan(v["price_usd"])]

    found = {(r.trained_month, r.tested_month): r.asDict() for r in jobs.backtest_price_model(spark, path).collect()}
    assert sorted(found) == [(a, b) for a in ends for b in ends if a < b]
    for (a, b), row in found.items():
        train, test = usable(stood[a]), usable(came[b])
        want = _plain(train, test)
        _same(row, {"n_train": len(train), "n_test": len(test), "r2": want["r2"], "rmse": want["rmse"]})
