"""Quality of texts by a support vector machine on naive Bayes features.

Features are n-grams that a text has or has not: single words, pairs of words, three characters in a
row by their kind, and whether words repeat the one before.  Each is scaled by the log of how
much more frequent it is among good texts than among bad ones, counted over all training rows.  A
linear model with hinge loss is fitted to a sample of them by dual coordinate descent, and its margins are
turned into probabilities on rows of the sample that it was not fitted to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.labelled import (FEATURES, class_counts, distinct_by_text, gather, held_out, log_ratios, sample_rows,
                                      scored, sigmoid, sums_by_text, training_rows)
from tablewright.llm.textscan import SPACED, gram_hashes, mix, scan_words
from tablewright.session import read_table

#: The model is fitted to about this many labelled rows at most.
FIT_ROWS = 10_000
#: Features in fewer training texts, or with a smaller log ratio, are left out.
MIN_TEXTS, MIN_RATIO = 10, 0.3

_kind = np.arange(256)  # punctuation stands for itself
_kind[list(b"abcdefghijklmnopqrstuvwxyz")] = ord("a")
_kind[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = ord("A")
_kind[list(b"0123456789")] = ord("0")
_kind[128:] = 128


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, hashed to ``FEATURES`` columns."""
    words = scan_words(data, offsets, SPACED)
    pairs = gram_hashes(words.hash, 2)
    again = np.concatenate([[False] * min(1, len(words.hash)), words.hash[1:] == words.hash[:-1]]).astype(np.uint64)
    repeats = gram_hashes(again, 3)
    kinds = _kind[data].astype(np.uint64)
    shapes = mix(kinds[:-2] << np.uint64(20) | kinds[1:-1] << np.uint64(10) | kinds[2:]) if len(kinds) > 2 else kinds[:0]
    columns = [(x % np.uint64(FEATURES)).astype(np.int32) for x in (words.hash, pairs, repeats, shapes)]
    parts, size = [], [0]
    for k, (a, b) in enumerate(zip(words.first, words.first[1:])):
        own = [columns[0][a:b], columns[1][a:max(a, b - 1)], columns[2][a + 1:max(a + 1, b - 2)], columns[3][offsets[k]:max(offsets[k], offsets[k + 1] - 2)]]
        parts += own
        size.append(sum(map(len, own)))
    return distinct_by_text(np.concatenate([*parts, columns[0][:0]]), np.cumsum(size))


def dual_coordinate_descent(features: np.ndarray, first: np.ndarray, values: np.ndarray, sign: np.ndarray,
                            cost: np.ndarray, epochs: int = 15) -> tuple[np.ndarray, float]:
    """``(weights, bias)`` of the linear model with the least hinge loss and squared weights.

    Each step solves for one row's multiplier, between 0 and the row's cost, with all others fixed
    (Hsieh et al., 2008).
    """
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(sign))
    norm = sums_by_text(values ** 2, first) + 1
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for k in rng.permutation(len(sign)):
            own, value = features[first[k]:first[k + 1]], values[first[k]:first[k + 1]]
            gap = sign[k] * (weights[own] @ value + bias) - 1
            new = min(max(alpha[k] - gap / norm[k], 0.0), cost[k])
            if new != alpha[k]:
                step = (new - alpha[k]) * sign[k]
                weights[own] += step * value
                bias += step
                alpha[k] = new
    return weights, bias


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """``(slope, offset)`` of the logistic curve that turns margins into probabilities."""
    x, at = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ at)
        at = at + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), x.T @ (label - p) - 1e-2 * at)
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Signed distances, with every text's features scaled to length 1."""
        ratio = self.ratio[features]
        length = np.sqrt(np.maximum(sums_by_text(ratio ** 2, first), 1e-12))
        return sums_by_text(ratio * self.weights[features], first) / length + self.bias

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(*ngram_features(data, offsets)) + self.offset)


def fit_quality(rows: DataFrame, limit: int = FIT_ROWS) -> QualityModel:
    """A model of ``label`` (0 or 1) by ``text``, from rows with a ``key``.

    Ratios are counted over all rows, the linear model is fitted to about ``limit``.  With rows of
    one class, or none, every text gets that class's share, smoothed.
    """
    counts, texts = class_counts(rows, ngram_features)
    model = QualityModel(log_ratios(counts, texts, MIN_TEXTS, MIN_RATIO), np.zeros(FEATURES), 0.0, 0.0, float(np.log((texts[1] + 1) / (texts[0] + 1))))
    if not texts.all():
        return model
    table, features, first = gather(sample_rows(rows, limit), ngram_features, model.ratio != 0, ["key", "label"])
    order = table["key"].argsort(kind="stable").to_numpy()
    fit = np.sort(order[np.arange(len(order)) % 5 > 0])
    label = table["label"].to_numpy(float)
    lengths = np.diff(first)
    values = model.ratio[features]
    values /= np.repeat(np.sqrt(np.maximum(sums_by_text(values ** 2, first), 1e-12)), lengths)
    chosen = np.repeat(np.isin(np.arange(len(label)), fit), lengths)
    share = np.maximum(1, np.bincount(label[fit].astype(int), minlength=2)) / len(fit)
    model.weights, model.bias = dual_coordinate_descent(
        features[chosen], np.concatenate([[0], np.cumsum(lengths[fit])]), values[chosen], 2 * label[fit] - 1, 0.5 / share[label[fit].astype(int)])
    rest = np.setdiff1d(np.arange(len(label)), fit)
    rest = rest if len(np.unique(label[rest])) == 2 else np.arange(len(label))
    model.slope, model.offset = calibrate(model.margins(features, first)[rest], label[rest])
    return model


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, key: str = "doc_id",
                     text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each text is of good quality.

    Labels of held-out rows, a quarter of all, are not learned from.  Null and empty texts have no features and get the score
    that the model gives without any.  Without documents there are no rows; other columns are ignored.
    """
    model = fit_quality(training_rows(docs, labels, label, 4, 2, key, text))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scored(docs, lambda data, offsets: shared.value.score(data, offsets), key, text).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents, learned from the labelled ones."""
    return classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
