"""Toxicity as a severity grade, by cumulative-link ordinal regression on a text's words.

One weight per word (and per word beginning) is shared by all thresholds between grades:
P(grade >= k) = sigmoid(sum of weights - threshold k). Training labels only say toxic or
not, so the grades of toxic examples come from how many of the words they use that tell
toxic and other examples apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session
from airsift.llm.remembered import Remembered

GRADES = 3
# Most toxic and other labelled documents that the model is fitted on, and its features.
TOXIC, OTHER, FEATURES = 4_000, 8_000, 512
# Least likelihood-ratio statistic of a feature (about one chance in 100,000).
EVIDENCE = 20.0
STEPS, RATE, DECAY = 400, 0.05, 2e-3
BEGINNING = 4
_MARKS = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"


def word_features(word: str) -> tuple[str, ...]:
    """The word without marks around it, in lower case, and its first letters if it's longer."""
    word = word.strip(_MARKS).lower()
    if not word:
        return ()
    return (word, word[:BEGINNING] + "*") if len(word) > BEGINNING else (word,)


def features_of(text: str, by_word: dict) -> set[str]:
    """The features of a text's words; ``by_word`` remembers those of words met before."""
    return {f for word in set(text.split()) for f in by_word[word]}


class Model:
    """``weights`` by feature and the rising ``thresholds`` between grades."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def grades(self, totals: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1 up, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - totals[:, None], -30, 30)))


def _evidence(toxic: Column, other: Column, n_toxic: int, n_other: int) -> Column:
    """Likelihood-ratio statistic of a feature that so many toxic and other examples have."""
    share = (toxic + other) / (n_toxic + n_other)

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (surprise(toxic, n_toxic * share) + surprise(other, n_other * share)
                + surprise(n_toxic - toxic, n_toxic * (1 - share)) + surprise(n_other - other, n_other * (1 - share)))


def telling_features(examples: DataFrame) -> list[str]:
    """The features most clearly commoner among toxic examples (``label, features``), at most ``FEATURES``."""
    n = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(n) < 2:
        return []
    counts = examples.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    evidence = _evidence(F.col("toxic"), F.col("other"), n[1], n[0])
    best = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") * n[0] > F.col("other") * n[1])) \
        .select("feature", evidence.alias("evidence")).filter(F.col("evidence") >= EVIDENCE) \
        .orderBy(F.desc("evidence"), "feature").limit(FEATURES)
    return [r.feature for r in best.collect()]


def fit(examples: list[list[str]], toxic: np.ndarray, names: list[str]) -> Model:
    """Fit a weight for each of ``names`` and the thresholds by gradient descent on the ordinal
    likelihood; an example is the list of those features it has."""
    if not names:
        return Model({}, np.full(GRADES, 30.0))
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(examples), len(names)), dtype=np.float32)
    for row, features in enumerate(examples):
        x[row, [place[f] for f in features]] = 1
    found = x.sum(axis=1)
    cuts = np.quantile(found[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + np.searchsorted(cuts, found), 0)

    # Toxic and other examples weigh the same in all, so a single clear word can tell.
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    w = np.ones(len(names))
    steps = np.array([2.0] + [0.0] * (GRADES - 1))  # first threshold, then logs of the gaps
    first, second = np.zeros(len(w) + GRADES), np.zeros(len(w) + GRADES)
    for step in range(1, STEPS + 1):
        gaps = np.exp(steps[1:])
        thresholds = steps[0] + np.concatenate(([0], np.cumsum(gaps)))
        p = Model({}, thresholds).grades(x @ w)
        # Likelihood of the grade: P(>= grade) - P(>= grade + 1).
        upper = np.hstack([np.ones((len(x), 1)), p])[np.arange(len(x)), grade]
        lower = np.hstack([p, np.zeros((len(x), 1))])[np.arange(len(x)), grade]
        likely = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        total = -(up - low) * share
        by_threshold = np.array([(up * share)[grade == k].sum() - (low * share)[grade == k - 1].sum()
                                 for k in range(1, GRADES + 1)])
        tail = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate([total @ x + DECAY * w, tail[:1], tail[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, steps = w - move[:len(w)], steps - move[len(w):]
    thresholds = steps[0] + np.concatenate(([0], np.cumsum(np.exp(steps[1:]))))
    return Model(dict(zip(names, w.tolist())), thresholds)


def _featured(rows: DataFrame) -> DataFrame:
    """``label, features`` of rows with ``label, text``."""
    def run(batches):
        import pyarrow as pa

        by_word = Remembered(word_features)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                found.append(sorted(features_of(text, by_word)))
                by_word.trim()
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))],
                                             ["label", "features"])

    return rows.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "label int, features array<string>")


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``doc_id, held_out, severity, grade, toxic``, one row per input row, from the whole text.

    ``severity`` is the expected grade (0 to ``GRADES``), ``grade`` the highest grade that is
    more likely reached than not, and ``toxic`` says whether that is 1 or more. ``held_out``
    marks, from the id column, documents that the model must not learn from; it is fitted on
    at most ``TOXIC`` and ``OTHER`` labelled documents, drawn by a hash of their ids. Null
    texts count as empty, and texts without words have severity near 0. Labels that are null
    or lack a document are ignored; without labels of both kinds no text is toxic.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")) \
        .withColumn("held_out", F.coalesce(held_out, F.lit(False))).filter("label in (0, 1) and not held_out")
    drawn = [known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, TOXIC), (0, OTHER))]
    # At most TOXIC + OTHER ids, so every task can hold them.
    sample = drawn[0].union(drawn[1]).select("doc_id", "label")
    examples = session.saved(_featured(texts.join(F.broadcast(sample), "doc_id")), "toxicity-examples")
    names = telling_features(examples)
    # Of each example only the chosen features leave the executors.
    rows = examples.select("label", F.array_intersect("features", F.lit(names).cast("array<string>")).alias("features")) \
        .collect() if names else []
    model = fit([r.features for r in rows], np.array([r.label == 1 for r in rows], dtype=bool), names)

    def grade(batches):
        import pyarrow as pa

        weights = model.weights
        by_word = Remembered(lambda word: sum(weights.get(f, 0.0) for f in word_features(word)))
        for batch in batches:
            totals = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text").to_pylist()):
                totals[i] = sum(map(by_word.__getitem__, set(text.split())))
                by_word.trim()
            reached = model.grades(totals)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(reached.sum(axis=1)),
                 pa.array((reached >= 0.5).sum(axis=1), pa.int32())],
                ["doc_id", "held_out", "severity", "grade"])

    return texts.mapInArrow(grade, "doc_id long, held_out boolean, severity double, grade int") \
        .withColumn("toxic", F.col("grade") >= 1)
