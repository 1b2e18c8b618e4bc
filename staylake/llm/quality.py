"""A document quality classifier learnt from positive and unlabelled texts.

Trusted documents are the positives. Everything else on the web is a mixture
of good and bad, so it isn't taken as negative: its risk as negatives, less
what the positives in it contribute, estimates the risk on the bad ones. That
estimate is kept from going below zero, which would mean overfitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.texts import Words, map_texts
from staylake.llm.traits import TRAITS, traits


#: Traits that count. Numbers in a text, such as an address, don't make it poor.
COUNTED = [i for i, name in enumerate(TRAITS) if name != "digits"]


@dataclass(frozen=True)
class QualityModel:
    """Weights over a text's traits, their squares and products."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of each row of traits to be of good quality."""
        return 1 / (1 + np.exp(-np.clip(widened((rows - self.centre) / self.scale) @ self.weights, -30, 30)))


def widened(rows: np.ndarray) -> np.ndarray:
    """Bounded traits with their products and a constant."""
    rows = np.clip(rows, -4, 4)
    one, two = np.triu_indices(rows.shape[1])
    return np.concatenate([np.ones((len(rows), 1)), rows, rows[:, one] * rows[:, two] / 4], axis=1)


def text_traits(texts: pa.Array) -> np.ndarray:
    """One row of the counted traits for each whole text."""
    words = Words(texts)
    return traits(words, words.hashes(), words.bounds, words.first)[:, COUNTED]


def minimised(gradient, size: int, steps: int = 600, rate: float = 0.03) -> np.ndarray:
    """Weights after descending a gradient with momentum and scaled steps."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows, from scores of both.

    Above any score, the unlabelled hold at least their positives; where they
    hold least, relative to the positives, there are hardly any others. A
    margin for chance keeps small tails from deciding.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    above = [np.searchsorted(np.sort(x), cuts) / len(x) for x in (positive, unlabelled)]
    chance = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    kept_positive, kept_unlabelled = 1 - above[0], 1 - above[1]
    best = np.argmin((kept_unlabelled + chance) / np.maximum(kept_positive, 1e-9))
    return float(np.clip(kept_unlabelled[best] / kept_positive[best], 0.05, 0.98))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, decay: float = 3e-3) -> QualityModel:
    """Fit a model to the traits of trusted and of unlabelled texts."""
    both = np.concatenate([positive, unlabelled])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = widened((positive - centre) / scale), widened((unlabelled - centre) / scale)
    chance = lambda rows, w: 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))

    def told_apart(w: np.ndarray) -> np.ndarray:
        return p.T @ (chance(p, w) - 1) / len(p) + u.T @ chance(u, w) / len(u) + decay * w

    rough = minimised(told_apart, p.shape[1])
    prior = class_prior(p @ rough, u @ rough)

    def risk_gradient(w: np.ndarray) -> np.ndarray:
        on_p, on_u = p @ w, u @ w
        as_negative = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        negative = u.T @ chance(u, w) / len(u) - prior * p.T @ chance(p, w) / len(p)
        if as_negative < 0:  # step back until the estimate is a risk again
            return -negative
        return prior * p.T @ (chance(p, w) - 1) / len(p) + negative + decay * w

    return QualityModel(centre, scale, minimised(risk_gradient, p.shape[1]), prior)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> QualityModel:
    """Learn from documents that ``labels`` (``doc_id, quality``) trusts.

    At most ``sample`` trusted and ``sample`` unlabelled documents are used,
    those with the least hash of their id; whole texts are read. Without any
    trusted document every text scores the same.
    """
    def chosen(rows: DataFrame, kind: int) -> DataFrame:
        usable = rows.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
        return usable.orderBy(F.xxhash64(F.lit(kind), "doc_id")).limit(sample).select(
            F.col("doc_id").alias("chosen id"), F.lit(kind).alias("kind"))

    picked = chosen(labels.filter("quality = 1"), 1).unionByName(chosen(docs, 0))
    texts = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("chosen id"))
    rows = map_texts(texts, lambda: lambda x: (pa.array(list(text_traits(x)), pa.list_(pa.float64())),),
                     "traits array<double>", keep=("kind",)).toPandas()
    each = [np.array(rows.loc[rows["kind"] == k, "traits"].tolist()).reshape(-1, len(COUNTED)) for k in (1, 0)]
    if not len(each[0]) or not len(each[1]):
        size = widened(np.zeros((1, len(COUNTED)))).shape[1]
        return QualityModel(np.zeros(len(COUNTED)), np.ones(len(COUNTED)), np.zeros(size), 0.5)
    return fit_quality(*each)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``keep``.

    Only the text is looked at. Null and empty texts are scored as texts
    without words; equal texts get equal scores.
    """
    scored = map_texts(docs, lambda: lambda x: (model.scores(text_traits(x)),), "score double", keep=keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def of_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that the model doesn't reject, all columns kept."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    return score_quality(whole, model, threshold, keep=("document",)).filter("predicted = 1").select("document.*")
