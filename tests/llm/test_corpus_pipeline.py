"""The pipeline's stages keep what they should."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as P
from pyspark.sql import functions as F
from texts import prose

from tablewright.session import read_table


def test_stages(spark, tables_mid):
    docs = read_table(spark, tables_mid, "documents")
    found = P.run(spark, tables_mid)
    assert set(docs.columns) < set(found.columns)
    assert found.select("doc_id", "shard").distinct().count() == found.select("doc_id").distinct().count()
    docs = docs.withColumn(P.ROW, F.col("doc_id"))
    kept = P.drop_near_duplicates(spark, docs, tables_mid)
    assert kept.columns == docs.columns and 700 < kept.count() < 1000
    again = P.drop_near_duplicates(spark, kept, tables_mid)
    assert again.count() == kept.count()


def test_null_and_repeated_ids(spark, tables_mid):
    """Rows without an id or with a repeated one are told apart: none is lost, and none is multiplied."""
    texts = [" ".join(prose(200 + k, 40)) for k in range(12)]
    ids = [None, None, None, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    rows = [*zip(ids, texts), (1, texts[3]), (1, texts[3]), (None, texts[0]), (None, None), (8, texts[6])]
    # The further columns are named like those that stages use or have used inside.
    own = ["_id", "_row", "component_id", "copies", "band"]
    docs = spark.createDataFrame([(i, t, "a", *[k] * len(own)) for k, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in own)).repartition(3)
    docs = docs.withColumn(P.ROW, F.monotonically_increasing_id()).checkpoint()
    for _, stage in P.STAGES[1:]:
        docs = stage(spark, docs, tables_mid).checkpoint()
    found = docs.collect()
    assert docs.columns == ["doc_id", "text", "source", *own, "shard"]
    assert all(len({r[c] for c in own}) == 1 and rows[r.band][1] == r.text for r in found)
    # One source keeps its size, so every text that is left is taken once.
    assert Counter((r.doc_id, r.text) for r in found) == Counter([*zip(ids, texts), (None, None)])
    assert len({r.shard for r in found if r.doc_id == 1}) == 1


def test_toxicity_is_decided_for_each_row(spark, tables_mid):
    """Rows with a null id go or stay by their own text, and every row gets a key of its own."""
    docs = read_table(spark, tables_mid, "documents")
    named = {r.text for r in P.drop_toxic(spark, docs, tables_mid).select("text").collect()}
    extra = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = P.drop_toxic(spark, docs.union(extra), tables_mid).select("doc_id", "text", P.ROW).collect()
    assert len({r[P.ROW] for r in kept}) == len(kept)
    by_id = Counter(r.text for r in kept if r.doc_id is not None)
    assert by_id == Counter(r.text for r in kept if r.doc_id is None)
    assert 0 < len(named) < docs.count()


def test_no_documents(spark, tables_mid):
    docs = read_table(spark, tables_mid, "documents").limit(0)
    for _, stage in P.STAGES:
        docs = stage(spark, docs, tables_mid).checkpoint()
        assert docs.count() == 0
