"""Removing passages that occur more than once, found by sorting suffixes.

A byte goes if any string of ``SPAN`` bytes around it also starts somewhere else.  Sorting the
suffixes at every byte would cost many times the corpus, so only some are sorted.  Of the
short strings in every ``SPAN`` bytes, the one with the smallest hash is an anchor.
Equal passages have equal anchors at equal places, so each repeated passage shows up as two
*pieces* of text around anchors of one hash.  Anchors that occur once are dropped first:

1. Pieces that are equal as a whole are found by counting.  This settles copies, however many.
2. Different pieces around one anchor may still share a passage.  The suffixes from the anchor
   on are sorted the deep-shallow way: passes over eight bytes at a time order them by their
   first bytes, and those still tied, which have long prefixes in common, go into blind tries.
   Neighbours in that order, joined by falling common prefix, are then matched with the pieces
   that agree longest to the left of the anchor.

Anchors around which very many different pieces lie are split up: each of their strings of ``SPAN``
bytes becomes a piece of its own, and counting settles those too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import Staging
from tablewright.llm.textscan import mix, powers, prefix_hashes, range_hash, ranges, text_slices
from tablewright.session import read_table, reliable_checkpoint

SPAN, GRAM = 200, 24
#: Different pieces around one anchor that are sorted together at most.
CROWD = 5_000
#: Pieces that one call sorts, on average.
PIECES_PER_CELL = 2_000
SHALLOW_WORDS = 6
#: A table of pieces or ranges with at most this many rows may be copied to every executor.
BROADCAST_ROWS = 500_000
#: So are the texts' repeated anchors up to this number, 40 MB of them, and the places of pieces to sort, 44 MB of them.
BROADCAST_ANCHORS, BROADCAST_PLACES = 5_000_000, 2_000_000

_PIECE = "start int, end int, length int, lead int, copies int, anchor long, piece long"


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, start, end, length, lead, copies, anchor, piece)`` of all pieces of some texts.

    A piece holds every string of ``SPAN`` bytes that has the same anchor, which lies ``lead`` bytes
    from its start.  Equal pieces that follow one another, as in a repeated word, are one
    row with their number in ``copies``; ``start`` and ``end`` then take in all of them.
    """
    strings = np.maximum(np.diff(offsets) - SPAN + 1, 0)
    if not strings.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(8))
    prefix = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    marks = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(len(prefix))[1][:-GRAM])
    bits = np.uint64(len(data).bit_length())
    low = (marks >> bits << bits) | np.arange(len(marks), dtype=np.uint64)
    width, reach = 1, SPAN - GRAM + 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if reach > width:
        low = np.minimum(low[:width - reach], low[reach - width:])
    starts = ranges(offsets[:-1], strings)
    anchor = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.concatenate([first[1:], [len(anchor)]]) - 1
    start, end, place = starts[first], starts[last] + SPAN, anchor[first]
    piece = range_hash(prefix, start, end)
    text = np.searchsorted(offsets, start, "right") - 1
    run = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])]))
    copies = np.diff(np.concatenate([run, [len(piece)]]))
    text, origin = text[run], offsets[text[run]]
    return (text, start[run] - origin, end[run + copies - 1] - origin, (end - start)[run], (place - start)[run], copies,
            marks[place[run]].astype(np.int64), piece[run].astype(np.int64))


def repeated_anchors(docs: DataFrame, key: str, text: str, staging: Staging) -> DataFrame:
    """``_id, known``: the anchors of each text that occur more than once in the corpus, for texts that have any.

    Most anchors occur once, and nothing around them can repeat.  Only hashes and ids are shuffled to tell.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                row, *_, copies, anchor, _ = find_pieces(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at).take(pa.array(row)), pa.array(anchor), pa.array(copies)],
                                                 names=["_id", "anchor", "copies"])

    kind = docs.schema[key].dataType.simpleString()
    found = staging.keep(docs.select(key, text).mapInArrow(scan, f"_id {kind}, anchor long, copies long"))
    repeated = found.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    return staging.keep(found.join(repeated, "anchor").groupBy("_id").agg(F.collect_set("anchor").alias("known")))


def document_pieces(docs: DataFrame, known: DataFrame, key: str, text: str) -> DataFrame:
    """All pieces around anchors that occur more than once, numbered in ``id``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                found = find_pieces(data, offsets)
                again = np.isin(found[6], batch.column(2).slice(at, end - at).flatten().to_numpy(zero_copy_only=False))
                row, *rest = (x[again] for x in found)
                ids = batch.column(0).slice(at, end - at).take(pa.array(row))
                kinds = [np.int32] * 5 + [np.int64] * 2
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.arange(number, number + len(row))), *[pa.array(x.astype(k)) for x, k in zip(rest, kinds)]],
                    names=["doc_id", "id", "start", "end", "length", "lead", "copies", "anchor", "piece"])
                number += len(row)

    few = (known.agg(F.sum(F.size("known"))).first()[0] or 0) <= BROADCAST_ANCHORS
    both = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")).join(
        F.broadcast(known) if few else known, F.col("doc_id") == F.col("_id"))
    kind = docs.schema[key].dataType.simpleString()
    return both.select("doc_id", "_text", "known").mapInArrow(scan, f"doc_id {kind}, id long, {_PIECE}")


def common(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def blind_trie(texts: list[bytes], members: list[int]) -> list[int]:
    """``members`` in the order of their texts.

    Inner nodes hold a depth and their children by the byte there; the bytes in between are not
    stored.  A text goes down blindly to any leaf, one comparison with which shows where it branches off.
    """
    root: tuple | list = [members[0]]

    def byte(x: int, depth: int) -> int:
        return texts[x][depth] if depth < len(texts[x]) else -1

    for x in members[1:]:
        node = root
        while isinstance(node, tuple):
            node = node[1].get(byte(x, node[0])) or next(iter(node[1].values()))
        other = node[0]
        if texts[x] == texts[other]:
            node.append(x)
            continue
        depth, above, node = common(texts[x], texts[other]), None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(x, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(x, depth)] = [x]
            continue
        fork = (depth, {byte(other, depth): node, byte(x, depth): [x]})
        if above is None:
            root = fork
        else:
            above[1][byte(x, above[0])] = fork
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][c] for c in sorted(node[1], reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """The positions of ``texts`` in sorted order."""
    width = 8 * SHALLOW_WORDS
    words = np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), ">u8").reshape(-1, SHALLOW_WORDS)
    order, group = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    tied = np.arange(len(texts))  # places in the order that are not settled yet
    for k in range(SHALLOW_WORDS):
        key = words[order[tied], k]
        by = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][by], key[by]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(group[tied]) != 0)])
        group[tied] = tied[fresh][np.cumsum(fresh) - 1]
        alone = fresh & np.concatenate([fresh[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            break
    out = order.tolist()
    for start, size in zip(*np.unique(group[tied], return_counts=True)):
        out[start:start + size] = blind_trie(texts, out[start:start + size])
    return out


def shared_reach(anchors: list[int], leads: list[int], bodies: list[bytes]) -> tuple[list[int], list[int]]:
    """How far each piece's passages shared with another piece reach before and after its anchor.

    Zero for both where no shared passage has ``SPAN`` bytes.  All such passages take in the anchor, so
    between the two reaches every byte is in one of them.
    """
    right = [a.to_bytes(8, signed=True) + b[lead:] for a, lead, b in zip(anchors, leads, bodies)]
    left = [b[:lead][::-1] for lead, b in zip(leads, bodies)]
    order, by_left = deep_shallow_order(right), deep_shallow_order(left)
    rank = {x: k for k, x in enumerate(by_left)}
    same = [common(right[a], right[b]) - 8 for a, b in zip(order, order[1:])]
    before, after = [0] * len(order), [0] * len(order)
    # Neighbours are joined by falling common prefix; a run keeps the ranks of its members' left sides.
    runs = [[rank[x]] for x in order]
    root = list(range(len(order)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for k in sorted((k for k, n in enumerate(same) if n >= GRAM), key=lambda k: -same[k]):
        small, large = sorted((find(k), find(k + 1)), key=lambda r: len(runs[r]))
        for r in runs[small]:
            at = bisect_left(runs[large], r)
            for other in runs[large][max(0, at - 1):at + 1]:
                x, y = by_left[r], by_left[other]
                reach = common(left[x], left[y])
                if reach + same[k] >= SPAN:
                    for z in (x, y):
                        before[z], after[z] = max(before[z], reach), max(after[z], same[k])
        for r in runs[small]:
            insort(runs[large], r)
        runs[small], root[small] = [], large
    return before, after


def small(df: DataFrame) -> DataFrame:
    """The table, to be sent to the texts if it is small enough; else the texts are shuffled to it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def piece_bodies(docs: DataFrame, heads: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id, start, lead, anchor, once, crowded, body``: the bytes of the pieces in ``heads``.

    A text's pieces are packed into a few arrays, so that many of them can be sent to the texts before these must be shuffled.
    """
    fields = ["start", "length", "lead", "anchor", "once", "crowded"]
    few = heads.count() <= BROADCAST_PLACES
    places = heads.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(*fields)).alias("_all")).select(
        "_id", *[F.col("_all")[c].alias(c) for c in fields])
    both = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("_body")).join(
        F.broadcast(places) if few else places, F.col("doc_id") == F.col("_id"))
    each = both.select("doc_id", "_body", F.explode(F.arrays_zip(*fields)).alias("_piece")).select("doc_id", "_body", "_piece.*")
    return each.select("doc_id", "start", "lead", "anchor", "once", "crowded", F.expr("substring(_body, start + 1, length)").alias("body"))


def repeated_ranges(docs: DataFrame, staging: Staging, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, start, end``: byte ranges, possibly overlapping, that make up all repeated passages."""
    pieces = staging.keep(document_pieces(docs, repeated_anchors(docs, key, text, staging), key, text))
    same = staging.keep(pieces.groupBy("anchor", "piece").agg(F.sum("copies").alias("n"), F.min("id").alias("head")))
    around = same.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    counted = staging.keep(pieces.join(same.join(around, "anchor"), ["anchor", "piece"]))
    copied = counted.where("n > 1").select("doc_id", "start", "end")

    heads = counted.where("mixed and id = head")
    crowded = heads.groupBy("anchor").agg(F.count(F.lit(1)).alias("around")).where(F.col("around") > CROWD)
    heads = staging.keep(heads.join(crowded, "anchor", "left").select(
        "doc_id", "start", "length", "lead", "anchor", (F.col("n") == 1).alias("once"), F.col("around").isNotNull().alias("crowded")))
    heads = staging.keep(piece_bodies(docs, heads, key, text))

    few = heads.where("not crowded")
    cells = max(1, -(-few.count() // PIECES_PER_CELL))

    def sort(pdf: pd.DataFrame) -> pd.DataFrame:
        before, after = shared_reach(pdf["anchor"].tolist(), pdf["lead"].tolist(), pdf["body"].tolist())
        place = pdf["start"] + pdf["lead"]
        out = pd.DataFrame({"doc_id": pdf["doc_id"], "start": place - before, "end": place + after})
        return out[(np.array(after) > 0) & pdf["once"].to_numpy(bool)]

    kind = docs.schema[key].dataType.simpleString()
    sorted_out = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(cells))).applyInPandas(
        sort, f"doc_id {kind}, start int, end int")

    strings = heads.where("crowded").select(
        "doc_id", "start", "once", "body", F.posexplode(F.expr(f"sequence(1, length(body) - {SPAN - 1})")).alias("k", "at"))
    strings = strings.select("doc_id", "once", (F.col("start") + F.col("k")).alias("start"),
                             F.sha2(F.expr(f"substring(body, at, {SPAN})"), 256).alias("string"))
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    split_up = strings.where("once").join(again, "string", "left_semi").select(
        "doc_id", "start", (F.col("start") + SPAN).alias("end"))
    return copied.union(sorted_out).union(split_up)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the bytes left, per document.

    Every byte within a string of 200 bytes that also starts elsewhere, in the same or another text,
    is removed, the first occurrence too.  A null text counts as an empty one, which has nothing to remove.  As
    bytes are cut, ``kept`` may begin or end within a character.  Ids must be unique and not null.  A table
    without rows gives no rows; other columns are ignored.
    """
    with Staging(docs.sparkSession, "pieces") as staging:
        spans = small(reliable_checkpoint(repeated_ranges(docs, staging, key, text).groupBy(F.col("doc_id").alias("_id")).agg(
            F.collect_list(F.struct("start", "end")).alias("spans"))))
    both = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")).join(
        spans, F.col("doc_id") == F.col("_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column(0), batch.column(2)
            for at, end, data, offsets in text_slices(batch.column(1)):
                size, removed, count, digest, kept = [], [], [], [], []
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    body, out, done, runs = data[a:b].tobytes(), [], 0, 0
                    for start, stop in sorted((s["start"], s["end"]) for s in spans[at + k].as_py() or ()):
                        if start > done or not runs:
                            out.append(body[done:start])
                            runs += 1
                        done = max(done, stop)
                    out = b"".join([*out, body[done:]])
                    size.append(len(body))
                    removed.append(len(body) - len(out))
                    count.append(runs)
                    digest.append(hashlib.sha256(out).hexdigest())
                    kept.append(out)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, end - at), *[pa.array(x, pa.int64()) for x in (size, removed, count)], pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return both.select("doc_id", "_text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages, as sizes and checksums."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")
