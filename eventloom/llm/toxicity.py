"""Toxicity scores from a linear model over hashed word n-grams.

The features of a text are the distinct words, word pairs and pairs with one
word between them that it holds, hashed into ``BUCKETS`` buckets.  The model is
a logistic regression fitted by FTRL-proximal: each coordinate has its own
learning rate, and the L1 term keeps most weights at zero, so the model is a
short list of buckets that every task can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import raw_texts, word_hashes

BUCKETS = 1 << 22
#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: bytes) -> np.ndarray:
    """Distinct buckets of a text's words, word pairs and skip pairs."""
    code = word_hashes(text.translate(PLAIN).split())
    first, skip = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([code, code[:-1] * first + code[1:], code[:-2] * skip + code[2:]]) * first
    return np.unique((mixed >> np.uint64(42)).astype(np.int32))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 4.0, l2: float = 1.0) -> ToxicityModel:
    """Fit the model to rows of buckets and their 0/1 labels, in the order given."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last coordinate is the intercept

    def weights(i: np.ndarray) -> np.ndarray:
        penalty = np.where(i == BUCKETS, 0.0, l1)
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty, 0.0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for row, label in zip(rows, labels):
            i = np.append(row, np.int32(BUCKETS))
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    used = np.flatnonzero(np.abs(z[:-1]) > l1)
    return ToxicityModel(used.astype(np.int32), weights(used).astype(np.float32), float(weights(np.array([BUCKETS]))[0]))


def train(texts: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = 16_000) -> ToxicityModel:
    """Fit a model to labelled texts.

    ``texts`` has ``key`` and ``text``, ``labels`` has ``key`` and ``toxic`` (0 or
    1).  At most ``max_rows`` labels are used, chosen by a hash of the key, so the
    fitted data are bounded whatever the size of the corpus.  Of rows that share a key,
    the first text in byte order is used.  Rows without a key,
    label or text are left out; without any labelled text, or with one class
    only, the model gives every text that class's score.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull())
        .groupBy(key).agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64(key), key).limit(max_rows)
    )

    @F.arrow_udf("array<int>")
    def buckets(column: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in raw_texts(column)], pa.list_(pa.int32()))

    def fit(batches):
        rows, places, labels = [], [], []
        for batch in batches:
            place, toxic, found = batch.columns
            ends, values = found.offsets.to_numpy(), found.values.to_numpy()
            rows += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]  # parts of the batch, not copies
            places += place.to_pylist()
            labels += toxic.to_pylist()
        order = np.argsort(np.array(places, np.int64), kind="stable")
        model = fit_ftrl([rows[i] for i in order], np.array(labels, float)[order])
        yield pa.RecordBatch.from_pydict({"buckets": [model.buckets.tobytes()], "weights": [model.weights.tobytes()],
                                          "intercept": [model.intercept if rows else -35.0]})

    fitted = (
        texts.select(key, "text").where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), key)  # at most max_rows keys
        .groupBy(key, "toxic").agg(F.min("text").alias("text"))  # and one text for each
        .select(F.xxhash64(key, "text").alias("place"), "toxic", buckets("text").alias("buckets"))
        .repartition(1)  # at most max_rows texts
        .mapInArrow(fit, "buckets binary, weights binary, intercept double")
        .first()
    )
    if not fitted:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), -35.0)
    return ToxicityModel(np.frombuffer(fitted.buckets, np.int32), np.frombuffer(fitted.weights, np.float32), fitted.intercept)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        dense = np.zeros(BUCKETS, np.float32)
        dense[model.buckets] = model.weights
        sums = np.array([dense[features(t)].sum() for t in raw_texts(column)], float)
        return pa.array(1 / (1 + np.exp(-np.clip(sums + model.intercept, -35, 35))))

    return score(text)
