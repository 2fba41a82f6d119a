"""Held-out accuracy of the text classifiers and their results on odd tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from texts import documents, odd_texts, prose

from tablewright.llm import quality as Q
from tablewright.llm import toxicity as T
from tablewright.session import read_table

CASES = [(T.classify_toxicity, "toxic", 5, 0, 0.5), (Q.classify_quality, "quality", 4, 2, 0.7)]


def check_columns(rows, folds: int, fold: int, threshold: float) -> None:
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)


@pytest.mark.parametrize("classify,label,folds,fold,threshold", CASES)
def test_held_out_accuracy(spark, tables_mid, classify, label, folds, fold, threshold):
    docs, labels = (read_table(spark, tables_mid, t) for t in ("documents", "labels"))
    rows = classify(docs, labels).collect()
    assert len(rows) == docs.count()
    check_columns(rows, folds, fold, threshold)
    known = {r.doc_id: r[label] for r in labels.collect()}
    hits = [r.predicted == known[r.doc_id] for r in rows if r.held_out and known.get(r.doc_id) is not None]
    assert np.mean(hits) > 0.9


@pytest.mark.parametrize("classify,label,folds,fold,threshold", CASES)
def test_odd_texts_without_usable_labels(spark, classify, label, folds, fold, threshold):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    one = spark.createDataFrame([(k, 1) for k in range(9)] + [(9, None)], f"doc_id long, {label} int")
    for labels in (none, one):
        rows = classify(docs, labels).collect()
        assert len(rows) == len(odd_texts())
        check_columns(rows, folds, fold, threshold)
    assert classify(docs.where("doc_id < 0"), one).collect() == []


def test_insults_are_toxic_and_clean_texts_are_not(spark):
    """The insults are made up for the test."""
    texts = [" ".join(prose(k, 60) + ["idiot", "pathetic", "scum"] * (k % 4 == 0)) for k in range(400)] + odd_texts()
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in T.classify_toxicity(docs, labels).collect()}
    assert [got[k] for k in range(400)] == [int(k % 4 == 0) for k in range(400)]
    assert not any(got[k] for k in range(400, len(texts)))
