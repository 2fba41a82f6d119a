"""Near-duplicate groups against a comparison of every pair that shares a run of words."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from texts import documents, doubled, odd_texts, prose, spaced

from tablewright.llm import components
from tablewright.llm import near_duplicates as N
from tablewright.llm.components import connected_components
from tablewright.session import read_table, reliable_checkpoint


def groups_by_brute_force(rows: list[tuple[int, str | None]], n: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows:
        words = spaced(text)
        sets[key] = ({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or {tuple(words)}) if words else set()
    where, root = defaultdict(list), {key: key for key in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for key, own in sets.items():
        for shingle in own:
            where[shingle].append(key)
    pairs = {(a, b) for keys in where.values() for a in keys for b in keys if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {key: (len(own), find(key)) for key, own in sets.items()}


def found(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("n", [4, 5])
def test_odd_texts(spark, n):
    docs = documents(spark, odd_texts())
    assert found(N.near_duplicates(docs, n)) == groups_by_brute_force([(r.doc_id, r.text) for r in docs.collect()], n)


def test_whole_table(spark, tables_odd):
    docs = read_table(spark, tables_odd, "documents")
    expected = groups_by_brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 4)
    assert found(N.near_duplicate_documents(spark, tables_odd)) == expected


def test_links_that_bypass_the_smallest_id(spark):
    """Text k shares most words with k + 1 but little with those further off, so one key can hold
    several links none of which touches its smallest id."""
    base = prose(7, 600)
    texts = [" ".join(base[25 * k:25 * k + 300]) for k in range(12)]
    docs = documents(spark, texts + texts[3:4] * 40)
    assert found(N.near_duplicates(docs)) == groups_by_brute_force([(r.doc_id, r.text) for r in docs.collect()], 5)


def variants(seed: int, count: int, most: int) -> list[str]:
    """Copies of one made-up text, each with up to ``most`` words changed, put in or taken out."""
    rng, base, out = random.Random(seed), prose(seed, 70), []
    for k in range(count):
        words = list(base)
        for j in range(rng.randrange(most + 1)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [f"new{k}x{j}"] * rng.randrange(2)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("most", [3, 7])
def test_variants_that_are_too_far_from_the_original(spark, most):
    """Links between variants that are not linked with the text from which all of them come."""
    docs = documents(spark, variants(most, 250, most) + variants(20 + most, 250, most)).checkpoint()
    assert found(N.near_duplicates(docs)) == groups_by_brute_force([(r.doc_id, r.text) for r in docs.collect()], 5)


def test_pairs_by_changes_lose_no_link(spark):
    """Every similar pair across components is proposed, whichever member is the hub."""
    texts = variants(5, 120, 6)
    docs = documents(spark, texts).checkpoint()
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(spaced, texts)]
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    for hub in (0, 17, 60):
        members = [(hub, k, hub if similar(hub, k) else k) for k in range(len(texts)) if k != hub]
        component = {k: c for _, k, c in members}
        expected = {(a, b) for a in component for b in component if a < b and component[a] != component[b] and similar(a, b)}
        pairs = N.pairs_by_changes(spark.createDataFrame(members, "a long, b long, component long"), docs, 5, 80, "doc_id", "text")
        assert expected <= {(r.a, r.b) for r in pairs.collect()}


def test_empty_table(spark):
    assert N.near_duplicates(documents(spark, ["x"]).where("doc_id < 0")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(7, 7), (250, 900)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, 5: 5, **{k: 5 for k in range(200, 260)}, 900: 5}


def test_components_shuffle_the_links_once_per_step(spark, monkeypatch):
    """Each shuffle leaves files for every partition, however few links there are."""
    shuffles = []

    def counted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return reliable_checkpoint(df)

    monkeypatch.setattr(components, "reliable_checkpoint", counted)
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(root) and {r.id: r.component for r in rows} == root
    assert shuffles and max(shuffles) == 2


def test_long_words_that_differ_are_not_copies(spark):
    docs = documents(spark, [w for n in (6, 8, 10, 12) for w in doubled(n)])
    assert all(r.kept for r in N.near_duplicates(docs).collect())
