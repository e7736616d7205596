"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams (one to three
characters) that occur in both: the blended spectrum kernel over presence,
normalised by the numbers of n-grams. A bounded number of landmark texts spans
the model (Nystroem), and kernel ridge regression fits one function per
language against the rest. Since the kernel is a product of presence vectors,
the landmarks and their coefficients fold into one matrix, and a batch of texts
is scored by one matrix product.

N-grams are hashed into a fixed number of bins. Null texts and texts without a
letter are ``und`` with score 0, as is every text if no labelled text exists.
Equal scores go to the language that comes first in order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import drawn

UNKNOWN = "und"
BINS = 1 << 13
#: Most training texts and landmarks of each language.
TEXTS_PER_LANGUAGE = 1_500
LANDMARKS_PER_LANGUAGE = 100
RIDGE = 1e-3
_BATCH = 256


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def presence(text: str | None) -> np.ndarray:
    """Which bins the n-grams of a text fall into."""
    row = np.zeros(BINS, bool)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    if len(codes):
        mixed = codes * np.uint32(2654435761)
        row[mixed >> np.uint32(19)] = True
        for other in (codes[1:], codes[2:]):
            mixed = (mixed[: len(other)] ^ other) * np.uint32(2246822519)
            mixed ^= mixed >> np.uint32(15)
            row[(mixed * np.uint32(3266489917)) >> np.uint32(19)] = True
    return row


def _normalised(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bins by languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for at in range(0, len(known), _BATCH):
            batch = known[at : at + _BATCH]
            values = _normalised(np.stack([presence(texts[i]) for i in batch])) @ self.weights
            for i, best, value in zip(batch, values.argmax(axis=1), values.max(axis=1)):
                names[i], scores[i] = self.languages[best], float(np.clip((1 + value) / 2, 0, 1))
        return names, scores


def fit(texts: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Kernel ridge regression on presence rows, with the first texts of each language as landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BINS, 0), np.float32))
    rows = _normalised(texts)
    chosen = np.concatenate([np.flatnonzero(languages == name)[:LANDMARKS_PER_LANGUAGE] for name in names])
    landmarks = rows[chosen]
    across, among = (rows @ landmarks.T).astype(float), (landmarks @ landmarks.T).astype(float)
    targets = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    matrix = across.T @ across + RIDGE * len(rows) * among + 1e-6 * len(rows) * np.eye(len(chosen))
    return LanguageModel(names, (landmarks.T @ np.linalg.solve(matrix, across.T @ targets)).astype(np.float32))


def train(documents: DataFrame) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang), an even sample of each language."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(presence(t)).tobytes())

    labelled = documents.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, BINS), bool), np.array([], object))
    rows = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    sample = labelled.where(drawn(F.col("doc_id"), rows, TEXTS_PER_LANGUAGE)).select("doc_id", "lang", packed("text").alias("bits")).toPandas()
    sample = sample.sort_values("doc_id")
    bits = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), np.uint8)).reshape(-1, BINS).astype(bool)
    return fit(bits, sample["lang"].to_numpy())


def predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function that gives (lang, score) of texts."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.to_list())
        return pd.DataFrame({"lang": names, "score": scores})

    return predict
