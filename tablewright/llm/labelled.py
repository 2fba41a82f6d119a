"""Helpers that the text classifiers share: training rows, hashed features, sparse sums, scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.textscan import text_slices

#: Features are hashed to so many columns.
FEATURES = 1 << 18
#: A table of labels with at most this many rows may be copied to every executor.
BROADCAST_LABELS = 2_000_000

#: ``(bytes, offsets)`` of some texts to ``(features, first)``: each text's distinct features.
Extract = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training, decided by a checksum of its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, key: str, text: str) -> DataFrame:
    """``key, text, label`` of the labelled documents that are not held out; null labels count as none."""
    known = labels.where(~held_out(key, folds, fold) & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    known = F.broadcast(known) if known.count() <= BROADCAST_LABELS else known
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, F.col("key") == F.col("_key")).drop("_key")


def sample_rows(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer, chosen by a hash of their key."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))


def class_counts(rows: DataFrame, extract: Extract) -> tuple[np.ndarray, np.ndarray]:
    """``(texts with each feature, texts)`` by label, over all rows.

    Every task counts its own texts first.  The result has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for at, end, data, offsets in text_slices(batch.column(0)):
                features, first = extract(data, offsets)
                own = np.repeat(label[at:end], np.diff(first))
                for k in (0, 1):
                    seen[k, :FEATURES] += np.bincount(features[own == k], minlength=FEATURES)
                    seen[k, FEATURES] += (label[at:end] == k).sum()
        full = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(seen[0, full]), pa.array(seen[1, full])], names=["feature", "n0", "n1"])

    table = rows.select("text", "label").mapInArrow(count, "feature long, n0 long, n1 long").groupBy("feature").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    out = np.zeros((2, FEATURES + 1))
    out[:, table["feature"].to_numpy(np.int64)] = table[["n0", "n1"]].to_numpy(float).T
    return out[:, :FEATURES], out[:, FEATURES]


def gather(rows: DataFrame, extract: Extract, keep: np.ndarray, extra: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """``(extra columns, features, first)`` of a bounded sample, with the features that ``keep`` has."""
    shared = rows.sparkSession.sparkContext.broadcast(keep)
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in extra)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(0)):
                features, first = extract(data, offsets)
                kept = shared.value[features]
                edges = np.concatenate([[0], np.cumsum(kept)])[first]
                features = features[kept].astype(np.int32)
                body = pa.array([features[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*[batch.column(1 + k).slice(at, end - at) for k in range(len(extra))], body], names=[*extra, "features"])

    got = rows.select("text", *extra).mapInArrow(take, f"{kinds}, features binary").toPandas()
    parts = [np.frombuffer(x, np.int32) for x in got["features"]]
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    return got[extra], np.concatenate([*parts, np.zeros(0, np.int32)]), first


def distinct_by_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where they start."""
    parts = []
    for a, b in zip(first, first[1:]):
        own = np.sort(values[a:b])
        parts.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return np.concatenate([*parts, values[:0]]), np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)


def log_ratios(counts: np.ndarray, texts: np.ndarray, least_texts: int, least_ratio: float) -> np.ndarray:
    """How much more often, in logs, texts of class 1 have a feature than those of class 0.

    Zero for features of fewer than ``least_texts`` texts and for ratios below ``least_ratio``.
    """
    share = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(share[1]) - np.log(share[0])
    return np.where((counts.sum(axis=0) >= least_texts) & (np.abs(ratio) >= least_ratio), ratio, 0.0)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text that has none."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=float)])[first])


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], key: str, text: str) -> DataFrame:
    """``doc_id, score`` of every document; ``score`` gets the bytes and offsets of some whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at), pa.array(score(data, offsets).astype(float))],
                                                 names=["doc_id", "score"])

    return docs.select(key, text).mapInArrow(run, f"doc_id {docs.schema[key].dataType.simpleString()}, score double")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
