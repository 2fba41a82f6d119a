"""The trie against one built turn by turn in a dictionary.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tablewright.llm import prefix_trie as P
from tablewright.session import read_table


def turn_by_turn(rows, more=()) -> set[tuple]:
    """``rows`` of ``(conversation, turn, role, text)``."""
    sequences = {c: [] for c in [*more, *(r[0] for r in rows)] if c is not None}
    for c, turn, role, text in rows:
        if c is not None:
            head = f"{len((role or '').encode())}:{role or ''}{text or ''}"
            sequences[c].append((turn is not None, turn or 0, hashlib.sha256(head.encode()).digest(), role or "", text or ""))
    members = defaultdict(list)
    sequences = {c: [t[3:] for t in sorted(s)] for c, s in sequences.items()}
    for c, s in sequences.items():
        for d in range(len(s) + 1):
            members[tuple(s[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(own) if len(sequences[c]) == len(node)) for node, own in members.items()}
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items()}


def built(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


TURNS = "conv_id long, turn int, role string, text string, name string, block int, root int"


def table(spark, rows):
    """Rows with further columns named like those that the operator uses inside."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], TURNS).repartition(3)


def test_whole_tables(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        rows = [(r.conv_id, r.turn, r.role, r.text) for r in read_table(spark, tables, "conversations").collect()]
        assert built(P.conversation_trie(spark, tables)) == turn_by_turn(rows)


@pytest.mark.parametrize("common", [10_000, 20])
def test_shared_beginnings_of_all_lengths(spark, monkeypatch, common):
    monkeypatch.setattr(P, "COMMON_SHARE", common)
    rng = random.Random(common)
    rows = []
    for c in range(120):
        base = random.Random(c % 3)
        shared = rng.randrange(0, 12)
        turns = [(base.choice("ab"), "é" * base.randrange(3)) for _ in range(shared)] + [(rng.choice("ab"), rng.choice("xy")) for _ in range(rng.randrange(3))]
        rows += [(c * 7 - 50, k, *t) for k, t in enumerate(turns)]
    assert built(P.prefix_trie(table(spark, rows), spark.range(900, 930).withColumnRenamed("id", "conv_id"))) == turn_by_turn(rows, range(900, 930))


def test_odd_turns(spark):
    long = "word " * 40_000
    rows = [(1, None, None, None), (1, 2, "", ""), (1, 2, "b", None), (2, None, "", ""), (2, 0, None, ""), (2, 1, "b", ""), (3, 1, "ab", "c"),
            (4, 1, "a", "bc"), (5, 1, "a", long), (6, -3, "a", long), (6, 5, "a", "end"), (6, 5, "a", "end"), (None, 1, "a", "lost"), (-7, 1, "a", long)]
    assert built(P.prefix_trie(table(spark, rows))) == turn_by_turn(rows)


def test_one_long_conversation_and_its_copy(spark):
    rows = [(c, k, "a", str(k % 3)) for c in (8, 9) for k in range(300)] + [(10, 0, "a", "0")]
    assert built(P.prefix_trie(table(spark, rows))) == turn_by_turn(rows)


def test_no_turns_and_no_conversations(spark):
    none = table(spark, [(1, 1, "a", "b")]).where("turn > 1")
    assert built(P.prefix_trie(none)) == set()
    assert built(P.prefix_trie(none, spark.range(3, 12).withColumnRenamed("id", "conv_id"))) == turn_by_turn([], range(3, 12))


def test_ids_in_many_pieces_hash_like_one_text(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        ends = spark.range(0, 500, 3).selectExpr("id as conv", "2L as depth", "id % 2 as conv_id").repartition(5)
        got = {r.conv_id: r.ends_sha256 for r in P.hashed_ids(ends).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: hashlib.sha256(",".join(str(c) for c in range(0, 500, 3) if c % 2 == k).encode()).hexdigest() for k in (0, 1)}
