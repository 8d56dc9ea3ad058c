"""A document quality classifier learned from positive and unlabelled texts.

Trusted good documents are the positives; a sample of the corpus, of unknown quality, is
the rest. The model minimises the non-negative unbiased risk: the loss of taking the
corpus for bad, less the share that its good documents add, never below zero. That share
is the class prior, estimated from the labelled rows.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session

# Most positive and unlabelled documents that the model is fitted on.
POSITIVES, UNLABELLED = 10_000, 20_000
STEPS, RATE, DECAY = 600, 0.05, 1e-4

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_COMMON = np.zeros(256, dtype=bool)
_COMMON[[ord(c) for c in ".,;:'\"-()?"]] = True


def text_features(text: bytes) -> list[float]:
    """Length, word length, symbol, capital, digit, variety and repetition measures of a text."""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size, n = max(len(text), 1), max(len(words), 1)
    letters = max(int(counts[_LETTER].sum()), 1)
    odd = size - letters - counts[_DIGIT | _SPACE | _COMMON].sum()
    return [float(np.log1p(len(words))), float(np.log(size / n)), max(float(odd), 0.0) / size,
            float(counts[_COMMON].sum()) / size, float(counts[_UPPER].sum()) / letters,
            float(counts[_DIGIT].sum()) / size, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines)]


N_FEATURES = 9


class Model:
    """A logistic model on standardised features, their squares and products."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    def expand(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -4, 4)
        i, j = np.triu_indices(x.shape[1])
        return np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j] / 4])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.expand(features) @ self.weights, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative unbiased risk by gradient descent with momentum terms.

    With nothing to learn from on either side, the model gives every text the score 0.5.
    """
    every = np.vstack([positive, unlabelled]) if len(positive) + len(unlabelled) else np.zeros((1, N_FEATURES))
    scale = every.std(axis=0)
    model = Model(every.mean(axis=0), np.where(scale > 1e-9, scale, 1.0), np.zeros(0))
    p, u = model.expand(positive), model.expand(unlabelled)
    w = np.zeros(model.expand(every[:1]).shape[1])
    model.weights = w
    if not len(p) or not len(u):
        return model
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        # Logistic losses: taking a positive for bad, and either sample for good.
        as_good = -prior * ((1 - good_p) @ p) / len(p)
        as_bad = good_u @ u / len(u) - prior * (good_p @ p) / len(p)
        risk = np.mean(-np.log1p(-good_u + 1e-12)) - prior * np.mean(-np.log1p(-good_p + 1e-12))
        gradient = (as_good + as_bad if risk >= 0 else -as_bad) + DECAY * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted``, one row per input row, from the whole text.

    ``held_out`` marks, from the id column, the documents whose labels and texts the model
    must not learn from. ``labels`` has the id and a label of 1 (good) or 0; positives are the
    rows labelled 1, and the zeros only count for the class prior. The model is fitted on at
    most ``POSITIVES`` and ``UNLABELLED`` documents, drawn by a hash of their ids. Null texts
    count as empty; labels that are null or lack a document are ignored. Without labels every
    score is 0.5. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            found = [text_features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "held_out", "features"])

    measured = session.saved(
        texts.mapInArrow(measure, "doc_id long, held_out boolean, features array<double>"), "text-features")
    learning = measured.filter("not held_out and doc_id is not null")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).filter("label in (0, 1)")
    labelled = session.saved(learning.join(known, "doc_id"), "labelled-features")
    ones, n = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    model = fit(_sample(labelled.filter("label = 1"), POSITIVES), _sample(learning, UNLABELLED),
                ((ones or 0) + 1) / (n + 2))

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("features")
            found = model.score(lists.flatten().to_numpy().reshape(-1, N_FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found)],
                ["doc_id", "held_out", "score"])

    return measured.mapInArrow(score, "doc_id long, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample(rows: DataFrame, most: int) -> np.ndarray:
    """Features of the ``most`` rows whose ids have the least hashes.

    Rows that can't be among them are left out by a bound on the hash first, as each task would
    otherwise send as many rows to the driver as are wanted in all.
    """
    hashed = rows.select("features", F.xxhash64("doc_id").alias("hash"), "doc_id")
    share = (most + 10 * most ** 0.5) / max(rows.count(), 1)
    if share < 1:
        hashed = hashed.filter(F.col("hash") < int(share * 2 ** 64) - 2 ** 63)
    drawn = hashed.orderBy("hash", "doc_id").select("features").limit(most).collect()
    return np.array([r.features for r in drawn]).reshape(-1, N_FEATURES)
