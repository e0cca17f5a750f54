"""Text quality scores from a linear model on n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.features import first_by_hash, fold, form_indicators, sampled_features, sigmoid
from tidepool.llm.texts import read_texts, text_score
from tidepool.sources.tables import read_table

BITS = 16
# Labelled rows a model learns from, at most: bounds the driver's memory and time.
MAX_TRAINING_ROWS = 8000
THRESHOLD = 0.7


@dataclass
class LinearModel:
    """Weights per indicator bin; ``scale`` and ``shift`` turn a margin into a score."""
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, bins: np.ndarray) -> float:
        return float(self.weights[bins].sum() / np.sqrt(max(len(bins), 1)) + self.bias)

    def score(self, bins: np.ndarray) -> float:
        return float(sigmoid(self.scale * self.margin(bins) + self.shift))


def log_count_ratios(bins: list[np.ndarray], y: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """log of each bin's share among positive rows over its share among negative rows."""
    counts = [smoothing + np.bincount(np.concatenate([np.zeros(0, np.int32), *(b for b, k in zip(bins, y) if k == c)]),
                                      minlength=size) for c in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(bins: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12,
              seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear hinge-loss fit by dual coordinate descent on indicators scaled by ``ratios``.

    Each step solves one row's dual variable exactly with the others held; it stays
    within [0, cost of its class], where classes weigh alike.
    """
    sign = np.where(y == 1, 1.0, -1.0)
    share = np.array([max((y == 0).mean(), 1e-9), max((y == 1).mean(), 1e-9)])
    cap = cost * 0.5 / share[y]
    rows = [ratios[b] / np.sqrt(max(len(b), 1)) for b in bins]
    norms = np.array([r @ r + 1 for r in rows])
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            b, x = bins[i], rows[i]
            slack = sign[i] * (weights[b] @ x + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cap[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                alpha[i] = new
                weights[b] += step * x
                bias += step
    return weights * ratios, bias


def best_cut(margins: np.ndarray, y: np.ndarray) -> float:
    """The margin that divides the classes with the best balanced accuracy."""
    order = np.argsort(margins, kind="stable")
    m, k = margins[order], y[order]
    right = np.cumsum(k == 0) / max((k == 0).sum(), 1) + 1 - np.cumsum(k == 1) / max((k == 1).sum(), 1)
    right[:-1][m[:-1] == m[1:]] = -1
    i = int(np.argmax(right))
    return float((m[i] + m[min(i + 1, len(m) - 1)]) / 2)


def train(bins: list[np.ndarray], y: np.ndarray, bits: int = BITS, threshold: float = THRESHOLD) -> LinearModel:
    """Fit on four fifths of the rows; the rest place the class boundary at ``threshold``.

    Without rows of both classes every text scores the share of positive rows.
    """
    if len(set(y.tolist())) < 2:
        p = min(max(float(y.mean()) if len(y) else 0.5, 0.01), 0.99)
        return LinearModel(np.zeros(1 << bits), 0.0, 0.0, float(np.log(p / (1 - p))))
    test = np.arange(len(y)) % 5 == 4
    if len(set(y[test].tolist())) < 2 or len(set(y[~test].tolist())) < 2:
        test = np.zeros(len(y), bool)
    learn = [b for b, t in zip(bins, test) if not t]
    weights, bias = fit_hinge(learn, y[~test], log_count_ratios(learn, y[~test], 1 << bits))
    model = LinearModel(weights, bias)
    held = test if test.any() else ~test
    margins = np.array([model.margin(b) for b, t in zip(bins, held) if t])
    cut, spread = best_cut(margins, y[held]), float(margins.std()) or 1.0
    model.scale = 2 / spread
    model.shift = float(np.log(threshold / (1 - threshold))) - model.scale * cut
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, bits: int = BITS,
                  id_col: str = "doc_id", text_col: str = "text") -> LinearModel:
    """A model from ``labels`` (id, y), where y is 1 for good texts and 0 for poor ones.

    Rows with a null or without a document are passed over, and an id labelled both ways
    counts as 0. At most ``max_rows`` are learned from, chosen by a hash of the id.
    """
    known = labels.select(id_col, "y").na.drop().groupBy(id_col).agg(F.min("y").alias("y"))
    return train(*sampled_features(docs, first_by_hash(known, id_col, max_rows), form_indicators, bits, id_col,
                                   text_col), bits)


def quality_score(model: LinearModel, text: str = "text", bits: int = BITS) -> Column:
    """From 0 to 1, higher where a good text is likelier; equal texts score alike, and
    null and empty texts score as a text without any n-gram."""
    return text_score(lambda t: model.score(form_indicators(t, bits)), text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, held_out = read_texts(spark, folder), fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).filter(~held_out)
    model = learn_quality(docs, labels.withColumnRenamed("quality", "y"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
