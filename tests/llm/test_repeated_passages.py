"""Removed passages against a count of every string of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from texts import documents, odd_texts, prose

from tablewright.llm import repeated_passages as R
from tablewright.session import read_table


def by_brute_force(rows) -> dict[int, tuple]:
    bodies = {key: (text or "").encode() for key, text in rows}
    times = Counter(hash(b[k:k + 200]) for b in bodies.values() for k in range(len(b) - 199))
    out = {}
    for key, body in bodies.items():
        gone = bytearray(len(body))
        for k in range(len(body) - 199):
            if times[hash(body[k:k + 200])] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(body, gone) if not g)
        runs = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        out[key] = (len(body), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def edited_copies(n: int) -> list[str]:
    """One passage with changes at random places, so that most parts are shared by some copies only."""
    rng, base = random.Random(5), " ".join(prose(11, 160))
    out = []
    for _ in range(n):
        text = list(base)
        for k in rng.sample(range(len(text)), 4):
            text[k] = rng.choice("xyz")
        out.append("".join(text)[rng.randrange(200):])
    return out


@pytest.mark.parametrize("crowd", [5_000, 10])
def test_odd_texts_and_edited_copies(spark, monkeypatch, crowd):
    """Also with anchors that count as crowded after ten pieces."""
    monkeypatch.setattr(R, "CROWD", crowd)
    docs = documents(spark, odd_texts() + edited_copies(60))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(R.remove_repeated_passages(docs)) == by_brute_force(rows)


def test_whole_table(spark, tables_odd):
    rows = [(r.doc_id, r.text) for r in read_table(spark, tables_odd, "documents").collect()]
    assert found(R.remove_repeats_from_documents(spark, tables_odd)) == by_brute_force(rows)


def test_no_rows(spark):
    assert R.remove_repeated_passages(documents(spark, ["x"]).where("doc_id < 0")).collect() == []


def test_order_of_suffixes():
    rng = random.Random(3)
    texts = [b"", b"\0", b"\0\0", b"a" * 50, b"a" * 50, b"a" * 49, b"a" * 300]
    texts += [b"ab" * 30 + bytes(rng.choices(b"ab\0", k=rng.randrange(9))) for _ in range(300)]
    assert [texts[k] for k in R.deep_shallow_order(texts)] == sorted(texts)
