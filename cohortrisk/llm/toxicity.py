"""Toxicity from character n-grams.

Each n-gram has an embedding. The embeddings of a short span of text are
averaged and go through a linear softmax; embeddings and classifier are trained
together. A misspelt word shares most n-grams with the word it stands for. A
document is as toxic as its most toxic span, so its length does not dilute a
single insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.words import SPACE, mix

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 4
#: Bytes of a span.
SPAN = 40
_PART = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[SPACE] = 32


def ngrams(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the n-gram that begins at each byte, for each order.

    White space counts as the edge of a word; n-grams that run over it have
    bucket 0, which no model uses.
    """
    data = _LOWER[data]
    space = np.concatenate([[0], np.cumsum(data == 32)])
    values = mix(np.arange(1, 257, dtype=np.uint64))
    coded, found = values[data], []
    for order in ORDERS:
        n = max(0, len(data) - order + 1)
        sums = np.zeros(n, np.uint64)
        for k in range(order):
            sums += coded[k : k + n] * np.uint64(2 * k * k + 6 * k + 1)
        buckets = (mix(sums + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        inner = space[order - 1 : order - 1 + n] - space[1 : 1 + n]
        buckets[inner > 0] = 0
        found.append(np.concatenate([buckets, np.zeros(len(data) - n, np.int32)]))
    return found


@dataclass
class ToxicityModel:
    """Log-odds that each n-gram adds to its span, and the scale of a document's score."""

    odds: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def worst_span(self, text: bytes) -> tuple[float, int]:
        """Log-odds of the most toxic span and its first byte."""
        worst = (-np.inf, 0)
        for at in range(0, len(text), _PART):
            data = np.frombuffer(b" " + text[at : at + _PART + SPAN] + b" ", np.uint8)
            total, number = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
            for buckets in ngrams(data):
                total[1:] += self.odds[buckets]
                number[1:] += buckets > 0
            total, number = np.cumsum(total), np.cumsum(number)
            width = min(SPAN, len(data))
            odds = (total[width:] - total[:-width]) / np.maximum(number[width:] - number[:-width], SPAN)
            best = int(odds.argmax())
            worst = max(worst, (float(odds[best]) + self.bias, at + max(0, best - 1)))
        return worst

    def score(self, text: bytes | None) -> float:
        """Probability that a text is toxic; 0 for one without words."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst_span(text)[0] + self.shift, -50, 50))))


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 5, seed: int = 0) -> ToxicityModel:
    """Fit a model to whole texts with a label each.

    In the first round every span of a toxic text counts as toxic; later ones
    take the worst span of each text, besides a random one of clean texts.
    """
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    embeddings[0] = 0
    direction = random.normal(0, 1, DIMENSIONS).astype(np.float32)
    steps_e, steps_d = np.full(len(embeddings), 1e-6), 1e-6
    model = ToxicityModel(embeddings @ direction)
    for step in range(rounds):
        spans, labels = [], []
        for text, label in zip(texts, toxic.tolist(), strict=True):
            starts = random.integers(0, max(1, len(text) - SPAN), 1 + 12 * (step == 0)).tolist()
            if step:
                starts = [model.worst_span(text)[1], *starts[: 1 - int(label)]]
            spans += [text[a : a + SPAN] for a in starts]
            labels += [label] * len(starts)
        labels = np.array(labels, float)
        balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
        order = random.permutation(len(spans))
        for _ in range(3 if step == 0 else 10):
            for part in np.array_split(order, max(1, len(order) // 4000)):
                data = np.frombuffer(b"".join(b" %s " % spans[i].ljust(SPAN) for i in part), np.uint8)
                buckets = np.stack(ngrams(data), 1).reshape(len(part), -1)
                share = 1 / np.maximum((buckets > 0).sum(1), SPAN)
                odds = (embeddings @ direction)[buckets].sum(1) * share + model.bias
                error = (1 / (1 + np.exp(-odds)) - labels[part]) * balance[part] / len(part)
                slope = np.bincount(buckets.ravel(), np.repeat(error * share, buckets.shape[1]), len(embeddings))
                slope[0] = 0
                met = np.flatnonzero(slope)
                pull = slope[met].astype(np.float32) @ embeddings[met]
                steps_e[met] += slope[met] ** 2 * (direction @ direction)
                steps_d += pull @ pull
                embeddings[met] -= (0.5 * slope[met] / np.sqrt(steps_e[met])).astype(np.float32)[:, None] * direction
                direction = direction - (0.1 / np.sqrt(steps_d)) * pull
                model.bias -= 0.5 * error.sum()
        model.odds = embeddings @ direction
    _calibrate(model, np.array([model.worst_span(t)[0] for t in texts]), toxic)
    return model


def _calibrate(model: ToxicityModel, odds: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the labels on the worst spans' log-odds."""
    middle, spread = odds.mean(), odds.std() + 1e-9
    x = np.stack([(odds - middle) / spread, np.ones(len(odds))], 1)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * fit)
    model.slope, model.shift = fit[0] / spread, fit[1] - fit[0] * middle / spread


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 1500) -> ToxicityModel | None:
    """Fit a model to labelled documents that are not held out.

    Takes ``max_rows`` toxic and twice as many clean documents at most, chosen by
    a hash of the id, from ``labels(doc_id, toxic)``; rows with a null are left out. Gives None when a
    class is missing.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("__id"), F.col("toxic").alias("__toxic")).distinct()
    chosen = [known.where(F.col("__toxic") == c).orderBy(F.xxhash64("__id"), "__id").limit(max_rows * (2 - c)) for c in (0, 1)]
    # 3 * max_rows ids and labels
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("__id")).where("trim(text) <> ''")
    rows = sample.select("doc_id", F.col("text").cast("binary").alias("text"), "__toxic").collect()
    rows.sort(key=lambda r: (r[0], r[2]))
    toxic = np.array([r[2] for r in rows], float)
    return train([bytes(r[1]) for r in rows], toxic) if 0 < toxic.sum() < len(toxic) else None


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3, score_col: str = "toxicity", flag_col: str = "is_toxic"
) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``is_toxic``, replacing columns of these names, or under names of your own.

    Whole texts count, whatever their length; null and empty ones score 0, as
    does every text without a model.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)  # one number for each n-gram bucket

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([spread.value.score(t) if spread.value else 0.0 for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col("text").cast("binary"))).withColumn(flag_col, F.col(score_col) >= threshold)
