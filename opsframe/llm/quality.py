"""Text quality from trusted examples alone: positive-unlabelled learning with a non-negative risk.

Good texts are easy to name, bad ones are endless. The classifier therefore sees texts that people marked as good,
and web text without any mark, and minimises

    prior * E_good[loss(good)] + max(0, E_unmarked[loss(bad)] - prior * E_good[loss(bad)])

where ``prior`` is the share of good texts among the unmarked ones. It is estimated first: a rough classifier ranks
both samples, and the share is the smallest ratio, over cut-offs, of unmarked to good texts above the cut-off.

A score adds one weight per measured property of the text (a scorecard over binned properties), so it is cheap to
apply and easy to explain. Fitting uses at most ``sample`` texts of each kind, chosen by a hash of their ids; every
text is measured and scored whole.

Null and empty texts are measured as texts without words. Without marked or unmarked texts to learn from, all
scores are 0.5. Repeated rows are scored alike, and a text counts as good only if all its marks say so.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.columns import unused_name
from opsframe.llm.words import slices, text_bytes

BINS = 16

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:'\"-()",
    "call": b"!?",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t\r\v\f",
    "line": b"\n",
    "other": bytes(range(0x80, 0x100)),
}
_MEMBERS = np.array([[c in members for c in range(256)] for members in _CLASSES.values()], np.int64)
N_PROPERTIES = len(_CLASSES) + 9


def measure(text: bytes | None) -> np.ndarray:
    """Properties of one text: shares of byte classes, repetition, and the lengths of words, sentences and lines."""
    text = text or b""
    # Counting widens its input eightfold, so long texts are counted in parts.
    parts = (np.frombuffer(text[i : i + (1 << 18)], np.uint8) for i in range(0, len(text), 1 << 18))
    shares = _MEMBERS @ sum((np.bincount(part, minlength=256) for part in parts), np.zeros(256, np.int64))
    words, lines = text.split(), text.split(b"\n")
    counts = Counter(words)
    n = max(1, len(words))
    return np.array([
        *(shares / max(1, len(text))),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(counts) / n ** 0.7,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        shares[0] / max(1, shares[0] + shares[1]),
        n / (1 + text.count(b".")),
        np.log1p(len(text) / len(lines)),
        len(set(lines)) / len(lines),
    ])


@dataclass
class QualityModel:
    """Cut-offs of the bins of each property, one weight per bin, and the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    offset: float
    prior: float

    def bins(self, measured: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(edges, column, "right") + i * BINS for i, (edges, column) in enumerate(zip(self.edges, measured.T, strict=True))]
        return np.stack(found, axis=1) if found else np.zeros((len(measured), 0), np.int64)

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.bins(measured)].sum(axis=1) + self.offset, -30, 30)))


def _fit(good: np.ndarray, unmarked: np.ndarray, size: int, prior: float, steps: int, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk by gradient steps with momentum; ``good`` and ``unmarked`` hold bin numbers."""
    weights, offset = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)

    def gradient(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        by_bin = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), size)
        return np.append(by_bin, slope.sum()) / len(bins)

    for step in range(1, steps + 1):
        p_good, p_unmarked = (1 / (1 + np.exp(-np.clip(weights[x].sum(axis=1) + offset, -30, 30))) for x in (good, unmarked))
        bad_risk = np.logaddexp(0, np.log(p_unmarked + 1e-12) - np.log1p(-p_unmarked + 1e-12)).mean()
        bad_risk -= prior * np.logaddexp(0, np.log(p_good + 1e-12) - np.log1p(-p_good + 1e-12)).mean()
        as_bad = gradient(unmarked, p_unmarked) - prior * gradient(good, p_good)
        slope = prior * gradient(good, p_good - 1) + as_bad if bad_risk >= 0 else -as_bad
        slope[:-1] += decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, offset = weights - move[:-1], offset - move[-1]
    return weights, offset


def estimate_prior(good: np.ndarray, unmarked: np.ndarray) -> float:
    """The share of good texts among unmarked ones, from the scores of both samples.

    Above any cut-off, unmarked texts are at least the good ones among them. The ratio of both tails is thus an upper
    bound, and close where the tail holds hardly any bad text; the margin keeps tiny tails from winning by chance.
    """
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    above_good = np.array([(good >= c).mean() for c in cuts])
    above_unmarked = np.array([(unmarked >= c).mean() for c in cuts])
    margin = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unmarked))
    best = np.argmin((above_unmarked + margin) / above_good)
    return float(np.clip(above_unmarked[best] / above_good[best], 0.01, 0.99))


def fit_model(good: np.ndarray, unmarked: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit the scorecard to the measured properties of good and of unmarked texts."""
    if not len(good) or not len(unmarked):
        return QualityModel(np.zeros((N_PROPERTIES, BINS - 1)), np.zeros(N_PROPERTIES * BINS), 0.0, 0.5)
    edges = np.quantile(np.concatenate([good, unmarked]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = QualityModel(edges, np.zeros(N_PROPERTIES * BINS), 0.0, 0.5)
    good_bins, unmarked_bins = model.bins(good), model.bins(unmarked)
    # The rough ranking learns on one half of each sample and is judged on the other.
    model.weights, model.offset = _fit(good_bins[::2], unmarked_bins[::2], len(model.weights), 0.5, steps // 4)
    model.prior = estimate_prior(model.score(good[1::2]), model.score(unmarked[1::2])) if min(len(good), len(unmarked)) > 1 else 0.5
    model.weights, model.offset = _fit(good_bins, unmarked_bins, len(model.weights), model.prior, steps)
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        found = [measure(text).tolist() for text in text_bytes(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(found, pa.list_(pa.float64()))], ["good", "properties"])


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = 20_000) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` and the marks in ``labels(doc_id, quality)``; only marks of 1 are used as such.

    ``usable`` is a condition on ``doc_id`` for rows that may be learnt from. At most ``sample`` good and ``sample``
    unmarked texts reach the driver, as their measured properties.
    """
    usable = F.lit(True) if usable is None else usable
    marks = labels.filter(F.col("doc_id").isNotNull() & usable).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull() & usable).distinct()
    kinds = {True: ids.join(marks.filter("quality = 1"), "doc_id", "left_semi"), False: ids.join(marks, "doc_id", "left_anti")}
    chosen = [
        found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.lit(good).alias("good"))
        for good, found in kinds.items()
    ]
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.select("good", "text").mapInArrow(_measured, "good boolean, properties array<double>").toPandas()
    split = [np.array(rows.properties[rows.good == good].tolist()).reshape(-1, N_PROPERTIES) for good in (True, False)]
    # The order in which tasks end must not change the model.
    return fit_model(*(x[np.lexsort(x.T)][np.random.default_rng(7).permutation(len(x))] for x in split))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add a score from 0 to 1 to every row; higher means more like the texts marked as good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 8 << 20):
            if batch.num_rows:
                found = shared.value.score(np.stack([measure(x) for x in text_bytes(batch, text)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score])

    kept = docs.drop(score)
    return kept.mapInArrow(rate, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""
    score = unused_name(docs, "quality_score")
    return score_quality(docs, model, text, score).filter(F.col(score) >= least).drop(score)
