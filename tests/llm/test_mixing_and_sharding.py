"""Laws of the source mix and of the shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from texts import documents, odd_texts, prose, spaced

from tablewright.llm import mixing as M
from tablewright.llm import sharding as S
from tablewright.session import read_table


def expected_targets(sizes: dict, weights: list[float], most: float) -> dict:
    """Shares by weight, lowered to the cap one source after another."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def check_mix(docs, got, weights=(1.0, 2.0, 3.0)) -> None:
    rows = {r.doc_id: r for r in docs.collect()}
    sizes, taken, target, smallest = Counter(), Counter(), {}, defaultdict(lambda: 10**9)
    for r in rows.values():
        sizes[r.source] += len(spaced(r.text))
    assert sorted(r.doc_id for r in got) == sorted(rows)
    for r in got:
        source = rows[r.doc_id].source
        assert r.size == len(spaced(rows[r.doc_id].text)) and r.source_size == sizes[source]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source] += r.taken
        target[source] = r.target
        if r.size:
            smallest[source] = min(smallest[source], r.size)
    expected = expected_targets(sizes, list(weights), 3)
    for source, want in expected.items():
        assert target[source] == pytest.approx(want)
        assert abs(taken[source] - want) <= max(0.02 * want, smallest[source])


def test_mix_of_whole_tables(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        check_mix(read_table(spark, tables, "documents"), M.mix_documents(spark, tables).collect())


def test_mix_caps_small_sources_and_repeats_itself(spark):
    texts = [" ".join(prose(k, 20 + k % 7)) if k % 3 else "one" for k in range(900)]
    docs = documents(spark, texts)
    one = M.mix_sources(docs, [1.0, 2.0, 3.0]).collect()
    check_mix(docs, one)
    again = M.mix_sources(docs.repartition(7, "text"), [1.0, 2.0, 3.0]).collect()
    assert {(r.doc_id, r.copies) for r in one} == {(r.doc_id, r.copies) for r in again}


def test_mix_of_odd_texts_and_no_rows(spark):
    docs = documents(spark, odd_texts())
    assert {r.doc_id: r.size for r in M.mix_sources(docs, [1.0]).collect()} == {
        r.doc_id: len(spaced(r.text)) for r in docs.collect()}
    assert M.mix_sources(docs.where("doc_id < 0"), [1.0]).collect() == []


def test_multipliers_meet_their_targets(spark):
    """All sources at once, against bisection; a null source, one without words and one at the cap included."""
    sizes = np.array([0.0, 5, 50, 2000])
    count = np.array([3, 10, 10, 2])
    total = int((sizes * count).sum())
    shares = {"low": 0.01, None: 0.5, "same": 1.0, "more": 1.7, "high": 2.99, "cap": 3.0, "none": 0.0}
    rows = [(s, int(x), int(n)) for s in shares for x, n in zip(sizes, count)] + [("empty", 0, 4)]
    sources = [(s, total, int(count.sum()), share * total) for s, share in shares.items()] + [("empty", 0, 4, 0.0)]
    got = {r.source: r for r in M.solve_multipliers(spark.createDataFrame(rows, "source string, size long, n long"), spark.createDataFrame(
        sources, "source string, source_size long, n_docs long, target double"), 3).collect()}
    assert (got["cap"].multiplier, got["none"].multiplier, got["empty"].multiplier) == (np.inf, -np.inf, 0)
    for source in ("low", None, "same", "more", "high"):
        low, high = -1e4, 1e4
        for _ in range(200):
            middle = (low + high) / 2
            words = (sizes * count * M.tilt(sizes, middle, total / count.sum(), 3)).sum()
            low, high = (middle, high) if words < shares[source] * total else (low, middle)
        assert got[source].multiplier == pytest.approx(low, rel=1e-5, abs=1e-7)


def test_shards_of_odd_texts(spark):
    docs = documents(spark, odd_texts() * 20)
    rows = {r.doc_id: r for r in docs.collect()}
    got = S.assign_shards(docs, [1.0] * 6).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    slots = defaultdict(list)
    for r in got:
        body = (rows[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 8, zlib.crc32(body), "key")
        assert r.grown_shard in (r.shard, 6) and 0 <= r.shard < 6
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert S.assign_shards(docs.where("doc_id < 0"), [1.0]).collect() == []


def test_shards_follow_weights_and_only_lose_to_a_new_one(spark):
    keys = spark.range(30_000)
    seen = keys.select(S.rendezvous_shard(keys.id, [1.0, 2.0, 3.0]).alias("three"),
                       S.rendezvous_shard(keys.id, [1.0, 2.0, 3.0, 2.0]).alias("four")).collect()
    assert all(r.four in (r.three, 3) for r in seen)
    share = Counter(r.three for r in seen)
    assert [share[k] / 30_000 for k in range(3)] == pytest.approx([1 / 6, 1 / 3, 1 / 2], abs=0.02)
    assert sum(r.four == 3 for r in seen) / 30_000 == pytest.approx(0.25, abs=0.02)


def test_slots_of_many_bins_have_no_gaps(spark):
    df = spark.range(5000).selectExpr("id", "cast(id % 3 = 0 as int) as shard")
    got = S.with_slots(df.union(df.limit(10)), "shard", ["id"], per_bin=100).toPandas()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
