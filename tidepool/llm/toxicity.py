"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

The risk of a classifier is estimated from positive and unlabelled rows alone, given
the share of positives (the class prior), and the part that stands for negatives is
kept from falling below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.features import first_by_hash, fold, sampled_features, sigmoid, word_indicators
from tidepool.llm.quality_model import LinearModel
from tidepool.llm.texts import read_texts, text_score
from tidepool.sources.tables import read_table

BITS = 18
# Rows a model learns from, at most: they bound the driver's memory and time.
MAX_TOXIC_ROWS = 4000
MAX_UNLABELLED_ROWS = 12000
# Fewer rows of a kind are too few to set some aside for finding the boundary.
MIN_ROWS = 30
THRESHOLD = 0.5


def telling_bins(bins: list[np.ndarray], positive: np.ndarray, size: int, least: float = 5.0) -> np.ndarray:
    """Whether each bin is more frequent among positive rows than among the others by
    ``least`` standard errors: the rest is chance and would only add noise."""
    share = np.zeros((2, size))
    for b, p in zip(bins, positive):
        share[0 if p else 1, b] += 1
    share /= np.maximum([[positive.sum()], [(~positive).sum()]], 1)
    pooled = np.maximum(share[1], 1 / max((~positive).sum(), 1))
    return (share[0] - share[1]) > least * np.sqrt(pooled * (1 - np.minimum(pooled, 0.99)) / max(positive.sum(), 1))


def fit_non_negative(bins: list[np.ndarray], positive: np.ndarray, prior: float, size: int, passes: int = 40,
                     batch: int = 1024, rate: float = 0.05, decay: float = 3e-3,
                     seed: int = 11) -> tuple[np.ndarray, float]:
    """Linear scores by mini-batches of the non-negative positive-unlabelled risk (logistic loss).

    ``positive`` marks the confirmed rows; the others are unlabelled, of which a share
    of ``prior`` is taken to be positive. When the estimated risk on negatives falls
    below zero the step is reversed. Steps are scaled per weight by running moments.
    """
    w = np.zeros(size + 1)
    w[size] = np.log(prior / (1 - prior))
    rows_of = [np.append(b, np.int32(size)) for b in bins]
    mean, square, steps = np.zeros_like(w), np.zeros_like(w), 0
    rng = np.random.default_rng(seed)
    confirmed, free = np.flatnonzero(positive), np.flatnonzero(~positive)
    parts = max(1, min(len(free) // batch, len(confirmed) // 16))
    for _ in range(passes):
        for p, u in zip(np.array_split(rng.permutation(confirmed), parts), np.array_split(rng.permutation(free), parts)):
            rows = [rows_of[i] for i in (*p, *u)]
            flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            z, of_pos = np.bincount(owner, w[flat], len(rows)), np.arange(len(rows)) < len(p)
            # Loss log(1 + e^z) where a row is called negative, log(1 + e^-z) where positive.
            s, as_negative = sigmoid(z), np.logaddexp(0, z)
            pull = np.where(of_pos, -prior / len(p), 1 / len(u)) * s
            if as_negative[~of_pos].mean() >= prior * as_negative[of_pos].mean():
                pull = pull - np.where(of_pos, prior / len(p), 0) * (1 - s)
            else:
                pull = -pull
            g = np.bincount(flat, pull[owner], size + 1)
            g[:size] += decay * w[:size]
            steps += 1
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
    return w[:size], float(w[size])


def least_risk_cut(positive: np.ndarray, free: np.ndarray, prior: float) -> float:
    """The margin with the least estimated share of wrong calls, from the margins of
    confirmed and of unlabelled rows; the highest of those within one standard error."""
    cuts = np.unique(np.concatenate([positive, free]))
    if len(cuts) < 2:
        return 0.0
    middle = (cuts[1:] + cuts[:-1]) / 2
    missed = np.searchsorted(np.sort(positive), middle) / len(positive)
    called = 1 - np.searchsorted(np.sort(free), middle) / len(free)
    risk = prior * missed + np.maximum(called - prior * (1 - missed), 0)
    least = risk.min()
    return float(middle[np.flatnonzero(risk <= least + np.sqrt(least * (1 - least) / len(free)))[-1]])


def unseen_margins(bins: list[np.ndarray], positive: np.ndarray, prior: float, size: int, parts: int = 3) -> np.ndarray:
    """Each row's margin by a model that was fitted to the other parts of the rows."""
    part, margins = np.random.default_rng(7).permutation(len(bins)) % parts, np.zeros(len(bins))
    for k in range(parts):
        others = np.flatnonzero(part != k)
        weights, bias = fit_non_negative([bins[i] for i in others], positive[others], prior, size)
        for i in np.flatnonzero(part == k):
            margins[i] = weights[bins[i]].sum() + bias
    return margins


def train(bins: list[np.ndarray], positive: np.ndarray, prior: float, bits: int = BITS) -> LinearModel:
    """The fitted weights with the boundary of least risk at score 0.5, found by cross-validation.

    ``bins`` is cut down in place to the bins that tell something, to save memory.
    Without confirmed rows nothing is known to be toxic and every text scores near 0.
    """
    if not positive.any() or positive.all():
        return LinearModel(np.zeros(1 << bits), -10.0)
    use = telling_bins(bins, positive, 1 << bits)
    for i, b in enumerate(bins):
        bins[i] = b[use[b]]
    prior = min(max(prior, 0.001), 0.999)
    weights, bias = fit_non_negative(bins, positive, prior, 1 << bits)
    enough = min(positive.sum(), (~positive).sum()) >= MIN_ROWS
    margins = (unseen_margins(bins, positive, prior, 1 << bits) if enough
               else np.array([weights[b].sum() + bias for b in bins]))
    return LinearModel(weights, bias - least_risk_cut(margins[positive], margins[~positive], prior))


def learn_toxicity(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame | None = None,
                   max_toxic: int = MAX_TOXIC_ROWS, max_unlabelled: int = MAX_UNLABELLED_ROWS, bits: int = BITS,
                   id_col: str = "doc_id", text_col: str = "text") -> LinearModel:
    """A model from ``labels`` (id, y), y being 1 for toxic, and unlabelled texts.

    Label rows with a null are passed over, and an id labelled both ways counts as
    toxic. The confirmed rows are learned from; the share of 1 among the labels is the
    class prior, and zeros are not used otherwise. Unlabelled text is taken from the ids
    in ``unlabelled`` (all of ``docs`` if not given). Both samples are bounded and chosen
    by a hash of the id.
    """
    known = labels.select(id_col, "y").na.drop().groupBy(id_col).agg(F.max("y").alias("y"))
    prior = known.agg(F.avg("y")).first()[0] or 0.0
    free = (docs if unlabelled is None else unlabelled).select(id_col).na.drop().distinct()
    sample = (first_by_hash(known.filter("y = 1").select(id_col, F.lit(1).alias("y")), id_col, max_toxic)
              .unionByName(first_by_hash(free, id_col, max_unlabelled).withColumn("y", F.lit(0))))
    bins, y = sampled_features(docs, sample, word_indicators, bits, id_col, text_col)
    return train(bins, y == 1, prior, bits)


def toxicity_score(model: LinearModel, text: str = "text", bits: int = BITS) -> Column:
    """From 0 to 1, higher where toxicity is likelier; equal texts score alike, and null
    and empty texts score as a text without words."""
    return text_score(
        lambda t: float(sigmoid(model.weights[word_indicators(t, bits)].sum() + model.bias)), text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of the held-out fifth."""
    docs, held_out = read_texts(spark, folder), fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter(~held_out)
    model = learn_toxicity(docs, labels.withColumnRenamed("toxic", "y"), docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic, learned from table ``labels``.

    Every row kept stays as it was, with all its columns.
    """
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).withColumnRenamed("toxic", "y")
    return docs.filter(toxicity_score(learn_toxicity(docs, labels)) < THRESHOLD)
