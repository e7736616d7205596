"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a linear model over binned text statistics
minimises the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_good[loss(-)])

with the logistic loss, so that scores estimate the probability that a text is
good. The model is fitted on bounded samples and scores whole texts where they
lie. Null and empty texts count as texts without words and get the score that
their statistics earn; without good examples every score is the class prior.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import sample

#: Most texts of each kind that a model is fitted on.
GOOD_SAMPLE = 20_000
UNLABELLED_SAMPLE = 40_000
#: Class prior where labels tell nothing about it.
DEFAULT_PRIOR = 0.8

_QUANTILES = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995, 0.998)
_STEPS, _RATE, _PENALTY = 600, 0.05, 1e-4


def _byte_groups() -> np.ndarray:
    """Which bytes count as upper case, digits, space, other letters and kinds of punctuation."""
    groups = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b"!?", b"|", b"#*$%&<>", b".,;:", b"\"'()[]{}/\\=+-_@^~`"]
    table = np.zeros((256, len(groups)))
    for i, chars in enumerate(groups):
        table[list(chars), i] = 1
    return table


_GROUPS = _byte_groups()


def text_statistics(text: str | None) -> np.ndarray:
    """Shares of character kinds, word and line lengths, and repetition in a text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(data, minlength=256) @ _GROUPS / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = len(words)
    triples = max(0, n - 2)
    return np.array([
        *shares,
        np.log1p(n),
        sum(map(len, words)) / max(1, n),
        sum(map(eq, words, words[1:])) / max(1, n),
        1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples else 0.0,
        1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ])


@dataclass(frozen=True)
class QualityModel:
    edges: list[np.ndarray]
    weights: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """One column per statistic and edge, 1 where the statistic is above it."""
        columns = [statistics[:, [i]] > edge for i, edge in enumerate(self.edges)]
        return np.hstack([*columns, np.ones((len(statistics), 1), bool)]).astype(np.float32)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(statistics) @ self.weights, -30, 30).astype(float)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """The model of least non-negative risk, found by gradient descent with Adam steps."""
    edges = [np.unique(np.quantile(column, _QUANTILES)) for column in unlabelled.T] if len(unlabelled) else []
    if not len(good) or not edges:
        return QualityModel([], np.array([np.log(prior / (1 - prior))]))
    model = QualityModel(edges, np.zeros(sum(map(len, edges)) + 1, np.float32))
    p, u, weights = model.features(good), model.features(unlabelled), model.weights
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, _STEPS + 1):
        fp, fu = p @ weights, u @ weights
        negative_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        gradient_negative = sigmoid(fu) @ u / len(u) - prior * (sigmoid(fp) @ p) / len(p)
        # Where the risk of the negative part falls below zero it is overfitted, and a step goes back.
        gradient = -prior * (sigmoid(-fp) @ p) / len(p) + gradient_negative if negative_risk >= 0 else -gradient_negative
        gradient = gradient + _PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights - _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(edges, weights.astype(np.float32))


def _statistics(rows: DataFrame) -> np.ndarray:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    found = rows.select(measure("text").alias("s")).toPandas()["s"]
    return np.stack(found.to_list()) if len(found) else np.zeros((0, 0))


def train(documents: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 1 or 0) of ``documents`` (doc_id, text).

    Only good labels are examples. The others serve, with them, to estimate the
    share of good texts, unless ``prior`` states it.
    """
    good = labels.where("quality = 1").select("doc_id")
    if prior is None:
        n, n_good = labels.select(F.count("quality"), F.count(F.when(F.col("quality") == 1, 1))).first()
        prior = n_good / n if n_good < n else DEFAULT_PRIOR
    prior = min(max(prior, 0.01), 0.99)
    trusted = F.broadcast(sample(good, "doc_id", GOOD_SAMPLE))
    return fit(_statistics(documents.join(trusted, "doc_id", "left_semi")), _statistics(sample(documents, "doc_id", UNLABELLED_SAMPLE)), prior)


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score
