"""The quality ranking learns from every labelled document."""

from __future__ import annotations

import numpy as np

from motorlot.llm.quality_ranking import FEATURES, fit_ranking


def test_weights_and_cut_come_from_all_pairs(spark):
    """Made-up features; the same loss over every listed pair has its minimum at the same weights."""
    rng = np.random.default_rng(3)
    labels = np.arange(240) % 4 > 0
    features = rng.normal(size=(240, len(FEATURES))) + 0.4 * labels[:, None] * (np.arange(len(FEATURES)) % 3)
    rows = [(x.tolist(), int(y)) for x, y in zip(features, labels, strict=True)]
    model = fit_ranking(spark.createDataFrame(rows, "features array<double>, label int").repartition(3))

    scaled = np.clip((features - features.mean(0)) / features.std(0), -4, 4)
    apart = (scaled[labels][:, None] - scaled[~labels][None]).reshape(-1, len(FEATURES))
    weights = np.zeros(len(FEATURES))
    for _ in range(25):
        wrong = 1 / (1 + np.exp(apart @ weights))
        curve = (apart * (wrong * (1 - wrong))[:, None]).T @ apart / len(apart) + np.eye(len(weights)) * 1e-3
        weights += np.linalg.solve(curve, apart.T @ wrong / len(apart) - 1e-3 * weights)
    assert np.allclose(model.weights, weights, atol=1e-3)
    assert abs(model.cut - np.sort(scaled @ model.weights)[60 * 239 // 240]) < 1e-6
