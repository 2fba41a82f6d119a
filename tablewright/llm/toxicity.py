"""Toxicity of texts by weak supervision.

Many simple voters look at every text: word lists, phrases, shouting, and lists of words that labelled
rows suggest.  No voter is right all the time and some repeat each other.  A
generative model of the votes, with toxicity as its hidden cause, estimates how often each voter fires on
toxic and on other texts, and which voters go together beyond that (a tree of the strongest such
ties).  It needs only how often each combination of votes occurs in the corpus.  Its posterior is
the label by which a sparse linear classifier of the texts' words is then trained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.labelled import (FEATURES, class_counts, distinct_by_text, gather, held_out, log_ratios, sample_rows,
                                      scored, sigmoid, sums_by_text, training_rows)
from tablewright.llm.textscan import LETTERS, gram_hashes, prefix_hashes, range_hash, scan_words, text_slices
from tablewright.session import read_table

#: The classifier is fitted to about this many labelled rows at most.
FIT_ROWS = 10_000
#: What a given label adds to the log odds, as a voter that is right 19 times out of 20.
LABEL_WEIGHT = float(np.log(19))
#: Words and beginnings that labelled rows suggest, at most, and the voters they are dealt to.  There must be enough of them for
#: every language: where no voter can speak, silence would count against a label.
LEARNED_WORDS, LEARNED_VOTERS = 400, 7
#: The label model's say ends here, so that a given label is never overruled outright.
LEAST_CHANCE = 0.05

#: Beginnings of words that count as features of their own.  Short stems are needed where a language inflects heavily.
STEM_BYTES = (4, 5, 7)

#: Word lists of English insults and slurs on a person's mind, worth and character, and of threats.
WORD_LISTS = (
    "idiot idiots moron morons stupid dumb imbecile fool fools dimwit clown clowns",
    "worthless pathetic loser losers useless disgusting trash garbage scum filth vermin",
    "kill die hurt hate destroy beat shoot strangle",
)
PHRASES = "shut up go away you are you idiot hate you"
VOTERS = len(WORD_LISTS) + LEARNED_VOTERS + 2


def word_columns(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return (scan_words(data, np.array([0, len(data)]), LETTERS).hash % np.uint64(FEATURES)).astype(np.int64)


def phrase_hashes() -> np.ndarray:
    data = np.frombuffer(PHRASES.encode(), np.uint8)
    return np.sort(gram_hashes(scan_words(data, np.array([0, len(data)]), LETTERS).hash, 2)[::2])


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns for each text's words and for their first 4, 5 and 7 bytes.

    Beginnings stand for all forms of a word, as languages with many endings have them.  Up to four
    occurrences of each have columns of their own, so that a word that is harmless once may count when it returns.
    """
    words = scan_words(data, offsets, LETTERS)
    prefix = prefix_hashes(LETTERS.folded[data])
    stems = [range_hash(prefix, words.start, np.minimum(words.end, words.start + n)) + np.uint64(n) for n in STEM_BYTES]
    columns = (np.column_stack([words.hash, *stems]) % np.uint64(FEATURES)).astype(np.int64)
    parts = []
    for a, b in zip(words.first, words.first[1:]):
        own = np.sort(columns[a:b], axis=None)
        place = np.arange(len(own))
        again = place - np.maximum.accumulate(np.where(np.concatenate([[True], own[1:] != own[:-1]])[:len(own)], place, 0))
        parts.append(((own + again * 77_773) % FEATURES)[again < 4])
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    return distinct_by_text(np.concatenate([*parts, columns[:0].ravel()]).astype(np.int32), first)


def voter_table(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For every word column, a bit for each word-list voter that it makes fire.

    The suggested words are those whose share of toxic texts exceeds that of others with the most
    evidence, dealt to voters in turn.
    """
    table = np.zeros(FEATURES, np.uint16)
    for k, words in enumerate(WORD_LISTS):
        table[word_columns(words)] |= np.uint16(1 << k)
    share = (counts + 0.5) / (texts[:, None] + 1)
    lift = np.log(share[1] / share[0])
    evidence = np.where((lift > 2) & (counts[1] >= 5), counts[1] * lift, 0)
    best = np.argsort(-evidence, kind="stable")[:LEARNED_WORDS]
    for k, column in enumerate(best[evidence[best] > 0]):
        table[column] |= np.uint16(1 << (len(WORD_LISTS) + k % LEARNED_VOTERS))
    return table


def votes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each text's votes, a bit for each voter."""
    out = np.zeros(len(offsets) - 1, np.int64)
    columns, first = word_features(data, offsets)
    fired = table[columns]
    hits = np.flatnonzero(fired)
    np.bitwise_or.at(out, np.searchsorted(first, hits, "right") - 1, fired[hits].astype(np.int64))
    words = scan_words(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    pairs = np.flatnonzero(np.isin(gram_hashes(words.hash, 2), phrase_hashes()))
    np.bitwise_or.at(out, text[pairs[text[pairs] == text[pairs + 1]]] if len(pairs) else pairs, 1 << (VOTERS - 2))
    loud = np.flatnonzero((data[:-1] == ord("!")) & (data[1:] == ord("!")))
    np.bitwise_or.at(out, np.searchsorted(offsets, loud, "right") - 1, 1 << (VOTERS - 1))
    return out


def vote_counts(rows: DataFrame, table: np.ndarray) -> np.ndarray:
    """How many texts have each combination of votes; its size depends on the number of voters alone."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << VOTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                seen += np.bincount(votes(data, offsets, shared.value), minlength=len(seen))
        full = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(seen[full])], names=["votes", "n"])

    found = rows.select("text").mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << VOTERS)
    out[found["votes"].to_numpy(np.int64)] = found["n"]
    return out


def strongest_ties(joint: np.ndarray, weight: np.ndarray) -> list[tuple[int, int]]:
    """``(voter, the voter it depends on)``, the first on none: the tree of most mutual information given the class.

    ``joint[c, i, j, a, b]`` is the chance of votes ``a`` and ``b`` of voters ``i`` and ``j`` in class ``c``.
    """
    one = np.einsum("ciiaa->cia", joint)
    shared = joint * np.log(np.maximum(joint, 1e-12) / np.maximum(one[:, :, None, :, None] * one[:, None, :, None, :], 1e-12))
    tie = np.einsum("cijab,c->ij", shared, weight)
    inside, order = {0}, [(0, -1)]
    while len(inside) < len(tie):
        i, j = max(((i, j) for i in range(len(tie)) if i not in inside for j in inside), key=lambda x: tie[x])
        inside.add(i)
        order.append((i, j))
    return order


def label_model(everything: np.ndarray, labelled: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance that a text is toxic for every combination of votes.

    ``everything`` counts all texts by their votes, ``labelled[c]`` those known to be of class ``c``.
    Expectation maximisation starts from the known ones, whose class stays as it is.
    """
    bits = (np.arange(1 << VOTERS)[:, None] >> np.arange(VOTERS)) & 1
    seen = np.flatnonzero(everything + labelled.sum(axis=0))
    onehot = np.eye(2)[bits[seen]]  # combination, voter, vote
    unknown, known = np.maximum(everything - labelled.sum(axis=0), 0)[seen], labelled[:, seen]
    weight = known + 0.0
    for _ in range(rounds):
        total = weight.sum(axis=1) + 1
        joint = np.einsum("cn,nia,njb->cijab", weight, onehot, onehot, optimize=True) + 0.25
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        score = np.repeat(np.log(total / total.sum())[:, None], len(seen), axis=1)
        for i, j in strongest_ties(joint, total / total.sum()):
            alone = joint[:, i, i, [0, 1], [0, 1]]
            alone = alone / alone.sum(axis=1, keepdims=True)
            if j < 0:
                score += np.log(alone[:, bits[seen, i]])
            else:
                given = joint[:, i, j] / joint[:, i, j].sum(axis=1, keepdims=True)
                score += np.log(given[:, bits[seen, i], bits[seen, j]])
        toxic = sigmoid(score[1] - score[0])
        weight = known + unknown * np.array([1 - toxic, toxic])
    out = np.full(1 << VOTERS, labelled[1].sum() / max(1, labelled.sum()))
    out[seen] = toxic
    return out


def fit_sparse_logistic(features: np.ndarray, first: np.ndarray, target: np.ndarray, penalty: float = 1e-3,
                        steps: int = 300) -> tuple[np.ndarray, float]:
    """``(weights, bias)`` of a logistic model of soft labels with few weights that are not zero.

    Columns are scaled by how rare they are.  Accelerated proximal gradient steps (Beck and Teboulle, 2009).
    """
    n = len(target)
    frequency = np.bincount(features, minlength=FEATURES)
    scale = np.where(frequency >= 5, 1 / np.sqrt(np.maximum(frequency, 1) / n), 0.0)
    value, row = scale[features], np.repeat(np.arange(n), np.diff(first))
    probe = np.ones(FEATURES)
    for _ in range(8):  # the largest curvature, by power iteration
        probe = np.bincount(features, value * sums_by_text(value * probe[features], first)[row], FEATURES)
        size = np.linalg.norm(probe)
        probe = probe / max(size, 1e-12)
    step = 1 / (0.3 * size / n + 1)
    at, ahead, pace = np.zeros(FEATURES), np.zeros(FEATURES), 1.0
    start = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    bias = ahead_bias = float(np.log(start / (1 - start)))
    for _ in range(steps):
        miss = sigmoid(sums_by_text(value * ahead[features], first) + ahead_bias) - target
        new = ahead - step * np.bincount(features, value * miss[row], FEATURES) / n
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_bias = ahead_bias - step * miss.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, ahead_bias = new + (pace - 1) / next_pace * (new - at), new_bias + (pace - 1) / next_pace * (new_bias - bias)
        at, bias, pace = new, new_bias, next_pace
    return at * scale, float(bias)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, first = word_features(data, offsets)
        return sigmoid(sums_by_text(self.weights[features], first) + self.bias)


def fit_toxicity(docs: DataFrame, rows: DataFrame, limit: int = FIT_ROWS) -> ToxicityModel:
    """A model from all texts of ``docs`` and labelled ``rows`` of ``key, text, label``.

    Votes are counted over all of them, the classifier is fitted to about ``limit`` labelled ones.  Without labels of both
    classes, every text gets the share of toxic ones, smoothed.
    """
    counts, texts = class_counts(rows, word_features)
    if not texts.all():
        return ToxicityModel(np.zeros(FEATURES), float(np.log((texts[1] + 1) / (texts[0] + 1))))
    table = voter_table(counts, texts)
    known = np.array([vote_counts(rows.where(F.col("label") == k), table) for k in (0, 1)])
    chance = label_model(vote_counts(docs, table), known)

    def with_votes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's words, and after them its votes as one more number."""
        features, first = word_features(data, offsets)
        return np.insert(features, first[1:], FEATURES + votes(data, offsets, table)), first + np.arange(len(first))

    keep = np.concatenate([log_ratios(counts, texts, 5, 0.5) != 0, np.ones(1 << VOTERS, bool)])
    table_rows, features, first = gather(sample_rows(rows, limit), with_votes, keep, ["label"])
    prior = np.clip(chance[features[first[1:] - 1] - FEATURES], LEAST_CHANCE, 1 - LEAST_CHANCE)
    # The row's own label is one more voter.
    target = sigmoid(np.log(prior / (1 - prior)) + LABEL_WEIGHT * (2 * table_rows["label"].to_numpy(float) - 1))
    features = np.delete(features, first[1:] - 1)
    return ToxicityModel(*fit_sparse_logistic(features, first - np.arange(len(first)), target))


def fitted_score(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of the bytes and offsets of some texts, for executors, that says how likely each is toxic."""
    model = fit_toxicity(docs.select(F.col(text).alias("text")), training_rows(docs, labels, label, 5, 0, key, text))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return lambda data, offsets: shared.value.score(data, offsets)


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, key: str = "doc_id",
                      text: str = "text", label: str = "toxic") -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each text is toxic.

    Labels of held-out rows, a fifth of all, are not learned from.  Null and empty texts have no words and get the score that
    the model gives without any.  Without documents there are no rows; other columns are ignored.
    """
    return scored(docs, fitted_score(docs, labels, key, text, label), key, text).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, key: str = "doc_id",
                  text: str = "text", label: str = "toxic") -> DataFrame:
    """The rows of ``docs``, with all columns, whose own text is not predicted to be toxic.

    ``key`` only finds the labels, so ids may be null or repeated.
    """
    score, column = fitted_score(docs, labels, key, text, label), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(column)):
                yield batch.slice(at, end - at).filter(pa.array(score(data, offsets) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from the labelled ones."""
    return classify_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
