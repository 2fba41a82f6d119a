"""Benchmark passages in documents against a look-up of every run of ten words."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from texts import documents, doubled, letters, odd_texts, prose

from tablewright.llm import decontamination as D
from tablewright.session import read_table


def by_brute_force(docs, items) -> dict[int, tuple]:
    windows = defaultdict(set)
    for key, text in items:
        words = letters(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(key)
    sizes = {len(w) for w in windows}
    out = {}
    for key, text in docs:
        words, hit, named = letters(text), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    named |= windows[w]
        ids = ",".join(sorted(str(x) for x in named if x is not None))
        out[key] = (len(words), len(hit), len(named - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in df.collect()}


def test_odd_texts(spark):
    long = prose(3, 200)
    items = [(1, " ".join(long[20:31])), (1, "one"), (20, "one"), (3, None), (4, ""), (None, " ".join(long[60:75])),
             (5, "Two, WORDS"), (6, "a " * 12), (7, " ".join(long[100:109])), (8, "; ".join(long[100:110])), (9, " ".join(long[185:] + ["end"]))]
    texts = [*odd_texts(), " ".join(long), ", ".join(long[25:45]), " ".join(long[22:31]), "a " * 11, "a " * 9, " ".join(long[95:] + long[:30])]
    docs = documents(spark, texts)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = found(D.find_contamination(docs, table))
    assert got == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], items)
    assert sum(x[4] for x in got.values()) >= 8


def test_whole_tables(spark, tables_odd, tables_mid):
    for tables in (tables_odd, tables_mid):
        docs, items = (read_table(spark, tables, t).collect() for t in ("documents", "benchmark"))
        expected = by_brute_force([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
        assert found(D.decontaminate_documents(spark, tables)) == expected


def test_empty_tables(spark):
    docs, none = documents(spark, ["one two"]), spark.createDataFrame([], "item_id long, text string")
    assert D.find_contamination(docs.where("doc_id < 0"), none).collect() == []
    assert [r.contaminated for r in D.find_contamination(docs, none).collect()] == [False]


def test_long_words_that_differ_are_no_hit(spark):
    ours, theirs = zip(*(doubled(n) for n in (6, 8, 10, 12)))
    items = spark.createDataFrame([(str(k), t) for k, t in enumerate(theirs)], "item_id string, text string")
    assert not any(r.contaminated for r in D.find_contamination(documents(spark, ours), items).collect())
    assert all(r.contaminated for r in D.find_contamination(documents(spark, theirs), items).collect())
