"""A quality classifier: linear support vectors on Naive Bayes features.

A text is the set of its character n-grams and of the patterns of words that
repeat the word before. Each feature is scaled by the log ratio of its
frequency in good and in bad texts, and a linear model with hinge loss is
fitted to these by dual coordinate descent. The fit uses a bounded sample of
labelled texts; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 2**18
MAX_TRAINING_ROWS = 8_000
ROUNDS, COST = 12, 1.0
_MULTIPLIER = np.uint32(2654435761)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text; none for an empty or null text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    seen = np.zeros(FEATURES, bool)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, 4):
        if len(codes) < n:
            break
        gram = gram[: len(codes) - n + 1] * np.uint32(257) + codes[n - 1 :] + np.uint32(1)
        seen[(gram * _MULTIPLIER) >> np.uint32(14)] = True
    words = data.split()
    repeats = np.fromiter(map(bytes.__eq__, words[1:], words), np.uint32, max(0, len(words) - 1))
    if len(repeats) > 2:
        seen[repeats[:-2] * 4 + repeats[1:-1] * 2 + repeats[2:]] = True
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of how much more frequent each feature is in good texts than in bad ones, with add-one smoothing."""
    counts = [1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=FEATURES) for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model that minimises the regularised hinge loss."""
    signs, weights, bias = np.where(good, 1.0, -1.0), np.zeros(FEATURES), 0.0
    norms, alpha = [float(v @ v) + 1.0 for v in values], np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), COST)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights, bias


class QualityModel(NamedTuple):
    """Log-count ratios, weights and bias of the fitted classifier."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _scaled(values: np.ndarray) -> np.ndarray:
    """Features of unit length, so that long texts weigh no more than short ones."""
    return values / max(float(np.sqrt(values @ values)), 1e-9)


def fit(texts: list[str | None], good: list[bool]) -> QualityModel:
    """Fit to labelled texts. If all have one label, every score speaks for it; without texts, for good."""
    good = np.array(good, bool)
    if good.all() or not good.any():
        nothing = np.zeros(FEATURES, np.float32)
        return QualityModel(nothing, nothing, 1.0 if good.all() else -1.0)
    rows = [features(t) for t in texts]
    ratios = log_count_ratios(rows, good)
    weights, bias = dual_coordinate_descent(rows, [_scaled(ratios[r]) for r in rows], good)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def quality_score(text: str | None, ratios: np.ndarray, weights: np.ndarray, bias: float) -> float:
    """From 0 to 1; higher means that good quality is likelier."""
    row = features(text)
    margin = float(weights[row] @ _scaled(ratios[row])) + bias
    return float(1 / (1 + np.exp(-np.clip(4 * margin, -60, 60))))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit to at most ``max_rows`` documents of ``labels(doc_id, quality)``, drawn by a hash of their ids."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality").toPandas()
    return fit(sample["text"].to_list(), (sample["quality"] == 1).to_list())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row, replacing columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    carried = [c for c in docs.columns if c not in ("score", "predicted")]

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([quality_score(t, *shared.value) for t in batch], dtype="float64")

    scored = docs.select(*carried, score(docs[text]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
