"""Language identification by a sparse multinomial logistic regression.

A text's features are the TF-IDF weights of its character n-grams, hashed into
``BUCKETS`` buckets.  The weights are fitted by following the regularised leader with an
elastic-net penalty, which leaves most of them at zero, and a temperature fitted to rows kept
apart makes the scores match how often the model is right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.text import texts

BUCKETS = 1 << 16
#: Lengths of the n-grams.
LENGTHS = (1, 2, 3, 4)
#: Language of texts without a letter.
UNKNOWN = "und"
LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])
#: One in so many labelled rows is kept apart for the temperature.
APART = 5


def term_counts(text: str) -> np.ndarray | None:
    """How often each bucket's n-grams occur in the letters of a text, or None if it has none.

    Letters are lower-cased; whatever stands between words counts as one space.
    """
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = LETTERS[code]
    if not letter.any():
        return None
    code = np.where(letter, code, np.uint32(32))[letter | np.append(True, letter[:-1])]
    found, gram = [], np.zeros(len(code), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        gram = gram[: len(code) - length + 1] * np.uint32(0x01000193) + code[length - 1:] + np.uint32(length)
        if length in LENGTHS:
            found.append(gram * np.uint32(0x9E3779B1) >> np.uint32(16))
        gram = gram[:-1]
    return np.bincount(np.concatenate(found), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the rarity of each bucket, and the buckets with a weight: one column of weights per language."""

    languages: list[str]
    rarity: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    temperature: float


def tf_idf(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, of length 1 together."""
    used = np.flatnonzero(counts)
    value = counts[used] * rarity[used]
    return used, value / np.sqrt(value @ value)


def softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(-1, keepdims=True))
    return power / power.sum(-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3, alpha: float = 1.0,
    beta: float = 1.0, l1: float = 0.05, l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and class, and intercepts, from rows in the order given.

    Each coordinate keeps the sum of its gradients and of their squares.  Its weight follows from
    both in closed form: zero within ``l1``, and the smaller the larger ``l2``.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))  # the last row is the intercept
    penalty = np.full((BUCKETS + 1, 1), l1)
    penalty[BUCKETS] = 0

    def weights(i) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for (used, value), label in zip(rows, labels):
            i, x = np.append(used, BUCKETS), np.append(value, 1.0)
            w = weights(i)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the true labels are likeliest; 1 without rows."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in tried]
    return float(tried[int(np.argmin(losses))])


def rarities(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all texts of ``documents``."""

    def found(batches):
        seen, total = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in texts(batch.column(0)):
                counts = term_counts(text)
                if counts is not None:
                    seen += counts > 0
                    total += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(used, BUCKETS).astype(np.int32), "n": np.append(seen[used], total)})

    totals = documents.select("text").mapInArrow(found, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    seen = np.zeros(BUCKETS + 1)
    for row in totals.collect():  # one row for each bucket at most
        seen[row.bucket] = row.n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def train(documents: DataFrame, key: str = "doc_id", max_rows: int = 5_000) -> LanguageModel:
    """Fit a model to the rows of ``documents`` (``key``, ``text``, ``lang``) that name a language.

    How rare each n-gram is follows from all texts.  The weights are fitted in one task to at most
    ``max_rows`` keys, chosen by a hash and shared equally among the languages.  Rows without a key,
    text or letter are left out, and so are all but one row of a repeated key.
    """
    known = documents.where(F.col(key).isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    place = F.xxhash64(key)
    languages = sorted(row.lang for row in known.select("lang").distinct().limit(max_rows).collect())
    rarity = rarities(documents)
    if not languages:
        return LanguageModel([], rarity, np.zeros(0, np.int32), np.zeros((0, 0)), np.zeros(0), 1.0)
    order = Window.partitionBy("lang").orderBy("place")
    chosen = (
        known.select("lang", place.alias("place")).distinct().withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= max(1, max_rows // len(languages))).drop("n")
    )

    def fit(batches):
        rows, labels, places = [], [], []
        for batch in batches:
            for text, lang, at in zip(texts(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts = term_counts(text)
                if counts is not None:
                    used, value = tf_idf(counts, rarity)
                    rows.append((used.astype(np.uint16), value.astype(np.float32)))
                    labels.append(languages.index(lang))
                    places.append(at)
        shuffled = np.argsort(np.array(places, np.int64), kind="stable")
        labels = np.array(labels, np.int64)
        apart, fitted = shuffled[::APART], np.delete(shuffled, np.s_[::APART])
        if not len(fitted):
            apart, fitted = fitted, shuffled
        weights, intercept = fit_ftrl([rows[i] for i in fitted], labels[fitted], len(languages))
        logits = np.array([rows[i][1] @ weights[rows[i][0]] + intercept for i in apart]).reshape(-1, len(languages))
        buckets = np.flatnonzero(weights.any(1)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "buckets": [buckets.tobytes()], "weights": [weights[buckets].astype(np.float32).tobytes()],
            "intercept": [intercept.tobytes()], "temperature": [fit_temperature(logits, labels[apart])],
        })

    model = (
        known.select("lang", place.alias("place"), "text")
        .join(F.broadcast(chosen), ["lang", "place"])  # at most max_rows rows, or one for each language
        .groupBy("lang", "place").agg(F.min("text").alias("text"))
        .select("text", "lang", "place").repartition(1)
        .mapInArrow(fit, "buckets binary, weights binary, intercept binary, temperature double").first()
    )
    return LanguageModel(
        languages, rarity, np.frombuffer(model.buckets, np.int32),
        np.frombuffer(model.weights, np.float32).reshape(-1, len(languages)), np.frombuffer(model.intercept), model.temperature,
    )


def language(text: Column | str, model: LanguageModel) -> Column:
    """The likeliest language of each whole text and its probability, as a struct ``lang_pred, score``.

    A text that is null or has no letter is 'und' with score 0, and so is every text if no language was learnt.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(column: pa.Array) -> pa.Array:
        weights = np.zeros((BUCKETS, len(model.languages)), np.float32)
        weights[model.buckets] = model.weights
        found, scores = [], []
        for text in texts(column):
            counts = term_counts(text) if model.languages else None
            if counts is None:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            used, value = tf_idf(counts, model.rarity)
            chances = softmax((value @ weights[used] + model.intercept) / model.temperature)
            found.append(model.languages[int(chances.argmax())])
            scores.append(float(chances.max()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted(text)
