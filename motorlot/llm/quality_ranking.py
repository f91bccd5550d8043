"""Document quality by Bradley-Terry ranking.

The chance that one document is preferred to another is the logistic function of
the difference of their scores, and a score is a weighted sum of a few features of
the whole text.  The weights are learnt from all pairs of a preferred and a rejected
labelled document by logistic loss on the feature differences.

The pairs are never listed.  In each step documents with nearly the same score are
summed up in Spark, and the loss of all pairs follows from the sums of each two
such groups: the work grows with the documents, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from motorlot.llm.labels import held_out, training_labels
from motorlot.llm.store import stored
from motorlot.llm.words import BLANK, hash_runs, run_bounds, slices, text_bytes

_CLASSES = {"symbols": b"#*$%&|<>", "stops": b".!?,;:", "exclamations": b"!", "digits": bytes(range(48, 58)), "capitals": bytes(range(65, 91))}
FEATURES = (*_CLASSES, "word_bytes", "repeats", "distinct", "length")
# Scores this close count as one in a step of the fit; their mean stands for them.
WIDTH = 1 / 32
_ROW, _COLUMN = np.triu_indices(len(FEATURES))
_SUMS = [f"s{k}" for k in range(1 + len(FEATURES) + len(_ROW))]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text: rates per word, share of distinct words, and log length; zeros without words."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    starts, ends = run_bounds(~BLANK[data], bounds) if len(data) else (np.zeros(0, np.int64),) * 2
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)
    some = np.maximum(words, 1)
    for k, chars in enumerate(_CLASSES.values()):
        member = np.isin(np.arange(256), list(chars))
        out[:, k] = np.diff(np.concatenate([[0], np.cumsum(member[data])])[bounds]) / some
    hashes = hash_runs(data, starts, ends)
    same = np.concatenate([[0], np.cumsum(np.append(hashes[1:] == hashes[:-1], False))])[: len(hashes) + 1]
    out[:, 5] = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[first]) / some
    out[:, 6] = (same[np.maximum(first[1:] - 1, first[:-1])] - same[first[:-1]]) / some
    out[:, 7] = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(first[:-1], first[1:], strict=True)]
    out[:, 8] = np.log1p(words)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        values = text_features(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "features"])


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: ``weights`` of the scaled features, and the raw score that parts good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -4, 4)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights - self.cut


def _grouped(model: Ranking):
    """A task that sums up its documents by label and score: their number, scaled features and products of these."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = model.scaled(batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES)))
            values = np.column_stack([np.ones(len(scaled)), scaled, scaled[:, _ROW] * scaled[:, _COLUMN]])
            groups = np.column_stack([batch.column("label").to_numpy(), np.floor(scaled @ model.weights / WIDTH)]).astype(np.int64)
            groups, member = np.unique(groups, axis=0, return_inverse=True)
            sums = np.zeros((len(groups), values.shape[1]))
            np.add.at(sums, member.ravel(), values)
            yield pa.record_batch([pa.array(x) for x in (*groups.T, *sums.T)], ["label", "level", *_SUMS])

    return task


def _step(rows: DataFrame, model: Ranking) -> np.ndarray:
    """The Newton step of the weights on the logistic loss of all (good, bad) pairs."""
    parts = rows.mapInArrow(_grouped(model), "label long, level long, " + ", ".join(f"{c} double" for c in _SUMS))
    groups = np.array(parts.groupBy("label", "level").agg(*[F.sum(c) for c in _SUMS]).orderBy("label", "level").collect())
    width = len(FEATURES)
    sides = []
    for label in (1, 0):
        sums = groups[groups[:, 0] == label][:, 2:]
        products = np.zeros((len(sums), width, width))
        products[:, _ROW, _COLUMN] = products[:, _COLUMN, _ROW] = sums[:, 1 + width :]
        sides.append((sums[:, 0], sums[:, 1 : 1 + width], products))
    (n_good, good, good_products), (n_bad, bad, bad_products) = sides
    apart = (good @ model.weights / n_good)[:, None] - (bad @ model.weights / n_bad)[None, :]
    wrong = 1 / (1 + np.exp(np.clip(apart, -30, 30)))
    curve = wrong * (1 - wrong)
    mixed = good.T @ curve @ bad
    second = np.tensordot(curve @ n_bad, good_products, 1) + np.tensordot(n_good @ curve, bad_products, 1) - mixed - mixed.T
    first = (wrong @ n_bad) @ good - (n_good @ wrong) @ bad
    pairs = n_good.sum() * n_bad.sum()
    return np.linalg.solve(second / pairs + np.eye(width) * 1e-3, first / pairs - 1e-3 * model.weights)


def _ranked(scores: DataFrame, rank: int, low: float, high: float) -> float:
    """The ``score`` at a rank (from 0) in ascending order, by counts in ever narrower ranges between two bounds."""
    for _ in range(4):
        width = (high - low) / 1000
        inside = scores.where((F.col("score") >= low) & (F.col("score") < high))
        counts = inside.groupBy(F.floor((F.col("score") - low) / width).alias("k")).count().orderBy("k").collect()
        if not counts:
            break
        ends = np.cumsum([r["count"] for r in counts])
        at = min(int(np.searchsorted(ends, rank, "right")), len(counts) - 1)
        rank -= int(ends[at - 1]) if at else 0
        low, high = low + counts[at]["k"] * width, low + (counts[at]["k"] + 1) * width
    return low


def fit_ranking(rows: DataFrame, steps: int = 25) -> Ranking:
    """Learn weights from all (good, bad) pairs of ``rows`` by Newton steps on the logistic loss.

    ``rows`` has ``features`` and ``label`` (1 good, 0 bad).  The cut is the
    quantile of all their scores at the share of bad documents.  With one class
    only there are no pairs, and every document scores alike.
    """
    width = len(FEATURES)
    moments = [f(F.get("features", F.lit(k))) for f in (F.avg, F.stddev_pop) for k in range(width)]
    n, good, *moments = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0)), *moments).first()
    if good in (0, n):
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    # Sums differ in their last digits with the order of tasks; rounded, every run gives the same model.
    moments = np.round(np.array(moments), 9)
    model = Ranking(moments[:width], moments[width:] + 1e-9, np.zeros(width), 0.0)
    for _ in range(steps):
        step = _step(rows, model)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-5:
            break
    model = replace(model, weights=np.round(model.weights, 7))
    most = 4 * float(np.abs(model.weights).sum()) + 1e-6

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.raw(batch.column("features").flatten().to_numpy().reshape(-1, width)))], ["score"])

    return replace(model, cut=_ranked(rows.mapInArrow(score, "score double"), (n - good) * (n - 1) // n, -most, most))


def rank_quality(docs: DataFrame, labels: DataFrame, good_from: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from ``good_from`` on) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); all its rows that
    aren't held out train the ranking.  NULL texts count as empty and are scored
    too.  Repeated rows are scored each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(texts.mapInArrow(_features, "doc_id long, features array<double>"), "features")
    model = fit_ranking(stored(measured.join(training_labels(labels, "quality"), "doc_id").select("features", "label"), "labelled"))
    at_cut = np.log(good_from / (1 - good_from))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = 1 / (1 + np.exp(-np.clip(model.raw(values) + at_cut, -30, 30)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", F.when(F.col("score") >= good_from, 1).otherwise(0).alias("predicted"))
