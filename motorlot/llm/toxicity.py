"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every window of a text is compressed with each; toxic windows come out shorter
with the toxic one.  A dictionary holds the runs of characters that set its texts
apart, so that text of neither kind compresses alike with both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, functions as F

from motorlot.llm.labels import held_out, training_sample
from motorlot.llm.store import stored

WINDOW = 256
# Lengths of the runs, taken from single words with the space before them.
RUNS = (5, 6, 7, 8)
# Dictionary sizes (in runs) that the calibration chooses from.
SIZES = (10, 12, 14, 16, 20, 28, 40)
# Zstandard stores small blocks that hardly shrink as they are; this prefix makes every match count.
_PREFIX = b"." * 80
_WORD = regex.compile(r"\w+")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Matches of five bytes or more, literals as they are, no frame fields."""
    form = zstandard.ZstdCompressionParameters(
        compression_level=-1, window_log=17, hash_log=14, chain_log=14, search_log=1, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=form, dict_data=content)


def _content(runs: list[str]) -> bytes:
    """A dictionary of runs, the first ones last, where matches are cheapest.

    Zstandard's fast search indexes every third position, and neither the first nor the last few.
    """
    parts = [run.encode() for run in reversed(runs)]
    return b"\0" * 18 + b"".join(part + b"\0" * (-len(part) % 3) for part in parts) + b"\0" * 16


def margins(texts: list[str | None], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves for each window, on average over the whole text."""
    one, other = _compressor(toxic), _compressor(ordinary)
    out = np.zeros(len(texts))
    for k, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        windows = [_PREFIX + data[a : a + WINDOW] for a in range(0, len(data), WINDOW)]
        out[k] = sum(len(other.compress(w)) - len(one.compress(w)) for w in windows) / max(len(data) / WINDOW, 0.25)
    return out


_COUNTS = ("ordinary", "toxic", "ordinary_texts", "toxic_texts")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of characters, how often the task's texts of either label hold it, and how many toxic or ordinary ones do."""
    counts = [Counter() for _ in range(4)]
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            seen: set[str] = set()
            for word, times in Counter(_WORD.findall((text or "").lower())).items():
                for run in {f" {word}"[k : k + n] for n in RUNS for k in range(len(word) - n + 2)}:
                    counts[label][run] += times
                    seen.add(run)
            counts[2 + label].update(seen)
    runs = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch([pa.array(runs, pa.string()), *(pa.array([c[r] for r in runs], pa.int64()) for c in counts)], ["run", *_COUNTS])


def _overlap(left: str, right: str) -> bool:
    """Whether one run holds the other's middle or may go on with it, as two runs of one word do."""
    return right[:4] in left or right[:3] == left[-3:]


def _dictionary(counts: DataFrame, own: str, texts: int, other: str, others: int) -> list[str]:
    """The runs that most set one label's texts apart, best first, the longest of those that overlap."""
    share, rest = F.col(own) / texts, (F.col(other) + 0.5) / others
    apart = counts.where((F.col(f"{own}_texts") >= 5) & (share > 20 * rest)).orderBy((F.col(f"{own}_texts") * F.log(share / rest)).desc(), F.length("run").desc(), "run").limit(4000)
    chosen: list[str] = []
    for run in (row.run for row in apart.collect()):
        if len(chosen) < max(SIZES) and not any(_overlap(run, c) or _overlap(c, run) for c in chosen):
            chosen.append(run)
    return chosen


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    cut: float
    spread: float


def _best_cut(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The best F1 of any threshold, and that threshold, half-way to the next lower value."""
    order = np.argsort(-values, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    ends = np.append(values[order][1:] < values[order][:-1], True)
    at = int(np.argmax(np.where(ends, f1, -1)))
    low = values[order][at + 1] if at + 1 < len(order) else values[order][at] - 1
    return float(f1[at]), float((values[order][at] + low) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel:
    """Dictionaries from three quarters of a bounded labelled sample, size and threshold from the rest.

    Without texts of both labels no text counts as toxic.
    """
    sample = stored(training_sample(docs.select("doc_id", "text"), labels, "toxic", sample_rows), "sample")
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4))
    fitting, rest = sample.where(part > 0).repartition(16), sample.where(part == 0)
    sizes = {row.label: row["count"] for row in fitting.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(_content([]), _content([]), 1.0, 1.0)
    counts = fitting.mapInArrow(_runs, "run string, " + ", ".join(f"{c} long" for c in _COUNTS)).groupBy("run").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    counts = stored(counts.where("ordinary_texts >= 5 or toxic_texts >= 5"), "runs")
    toxic = _dictionary(counts, "toxic", sizes[1], "ordinary", sizes[0])
    ordinary = _dictionary(counts, "ordinary", sizes[0], "toxic", sizes[1])
    choices = [(_content(toxic[:size]), _content(ordinary[:size])) for size in SIZES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            values = np.stack([margins(texts, *choice) for choice in choices], 1)
            yield pa.record_batch([batch.column("label"), pa.array(values.tolist(), pa.list_(pa.float64()))], ["label", "values"])

    measured = rest.repartition(16).mapInArrow(measure, "label int, values array<double>").toPandas()
    if not len(measured) or not measured["label"].any():
        return ToxicityModel(*choices[1], 1.0, 1.0)
    values, truth = np.array(measured["values"].tolist()), measured["label"].to_numpy()
    cuts = [_best_cut(values[:, k], truth) for k in range(len(choices))]
    best = max(range(len(choices)), key=lambda k: cuts[k][0])
    return ToxicityModel(*choices[best], cuts[best][1], float(values[:, best].std() + 1e-6))


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.3, sample_rows: int = 12_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from ``toxic_from`` on) of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  NULL texts count as empty
    and score as text with nothing toxic in it.  Repeated rows are scored each.
    """
    model, at_cut = fit_toxicity(docs, labels, sample_rows), np.log(toxic_from / (1 - toxic_from))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (margins(batch.column("text").to_pylist(), model.toxic, model.ordinary) - model.cut) / model.spread
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(3 * raw + at_cut, -30, 30))))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", F.when(F.col("score") >= toxic_from, 1).otherwise(0).alias("predicted"))
