"""Removed runs of lines against a plain pass over all windows of lines in order."""

from __future__ import annotations

from texts import documents, odd_texts, prose

from tablewright.llm import line_chunks as L
from tablewright.session import read_table


def by_one_pass(spark, docs, least: int = 2) -> dict[int, tuple]:
    """Finds repeated runs without chunks, by looking at one window of lines after another."""
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    chunks = L.line_chunks(docs, L.LINES_PER_CHUNK, "doc_id", "text").collect()
    for r in chunks:
        assert texts[r.doc_id].split("\n")[r.first - 1:r.last] == r.body.split("\n")
    out, seen = {}, {}
    for key, text in sorted(texts.items()):
        lines, gone = text.split("\n") if text is not None else [], set()
        for k in range(len(lines) - least + 1):
            where, at = seen.setdefault(tuple(lines[k:k + least]), (key, k))
            if where != key or k >= at + least:
                gone |= set(range(k, k + least))
        left = [x for k, x in enumerate(lines) if k not in gone]
        assert text is None or sum(r.last - r.first + 1 for r in chunks if r.doc_id == key) == len(lines)
        out[key] = (len(lines), len(gone), None if text is None else "\n".join(left))
    return out


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in df.collect()}


def test_odd_texts(spark):
    lines = prose(5, 40)
    texts = odd_texts() + ["\n".join(lines), "\n".join(["new", *lines[3:], *lines]), "\n" * 50, "\n".join(lines[10:])]
    docs = documents(spark, texts)
    got = found(L.remove_repeated_chunks(docs))
    assert got == by_one_pass(spark, docs)
    assert got[len(texts) - 1][1] > 10


def test_short_shared_passages(spark):
    """Runs of two to eight lines between lines of their own go from every text but the first."""
    shared = [prose(100 + n, n) for n in range(2, 9)]
    texts = ["\n".join(x for n, run in enumerate(shared) for x in [f"own {k} {n}", *run]) for k in range(3)]
    docs = documents(spark, texts)
    got = found(L.remove_repeated_chunks(docs))
    assert [got[k][1] for k in range(3)] == [0, 35, 35]
    assert got[2][2].split("\n") == [f"own 2 {n}" for n in range(7)]
    for least in (1, 3, 5):
        assert found(L.remove_repeated_chunks(docs, min_lines=least)) == by_one_pass(spark, docs, least)


def test_whole_table(spark, tables_odd):
    docs = read_table(spark, tables_odd, "documents").limit(300)
    assert found(L.remove_repeated_chunks(docs)) == by_one_pass(spark, docs)
    assert L.remove_repeated_lines(spark, tables_odd).count() == 1000


def test_chunks_do_not_shift(spark):
    """A line put in front changes the chunks around it only."""
    lines = prose(6, 400)
    docs = documents(spark, ["\n".join(lines), "\n".join(["new", *lines])])
    one, two = ({r.body for r in L.line_chunks(docs, 4, "doc_id", "text").where(f"doc_id = {k}").collect()} for k in (0, 1))
    assert len(one - two) <= 2


def test_no_rows(spark):
    assert L.remove_repeated_chunks(documents(spark, ["x"]).where("doc_id < 0")).collect() == []
