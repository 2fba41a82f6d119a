"""Finding benchmark passages in documents by winnowing.

Every run of 5 words has a hash, and of every 6 runs in a row the one with the smallest
hash is kept as a fingerprint.  Any passage of 10 words that a document shares with a
benchmark item therefore holds a fingerprint of both.  Fingerprints are joined, and each hit
is extended to both sides as far as the words agree.  Around a fingerprint, up to 5 words on
either side travel with it, which is as far as a 10-word passage can reach, so no text is
moved.  Items of fewer than 10 words are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.textscan import LETTERS, gram_hashes, lists, mix, scan_words, text_slices
from tablewright.session import read_table, reliable_checkpoint

WINDOW, GRAM = 10, 5
REACH = WINDOW - GRAM
#: Bits of the table that tells which hashes the benchmark has: 1 MB, whatever its size.
FILTER_BITS = 1 << 23

_FIELDS = "kind int, mark long, at int, near array<long>"


def winnow(grams: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every ``REACH + 1`` in a row of one text, the first if tied."""
    count = len(grams) - REACH
    if count <= 0:
        return np.zeros(0, np.int64)
    least, where = grams[:count].copy(), np.arange(count)
    for k in range(1, REACH + 1):
        lower = grams[k:k + count] < least
        least[lower] = grams[k:k + count][lower]
        where[lower] = np.flatnonzero(lower) + k
    return np.unique(where[text_of[:count] == text_of[REACH:REACH + count]])


def fingerprints(data: np.ndarray, offsets: np.ndarray, short: np.ndarray | None, known: np.ndarray | None):
    """``(words per text, text, kind, mark, at, near)`` of some texts' fingerprints.

    ``kind`` is the number of words of a short item, or ``WINDOW``.  ``near`` holds the hashes of the
    words that decide a match.  ``short`` lists the lengths of short items to look for; None makes
    these texts items, whose own length decides.  ``known`` drops hashes that the benchmark lacks.
    """
    words = scan_words(data, offsets, LETTERS)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    padded = np.concatenate([np.zeros(REACH, np.uint64), words.hash, np.zeros(WINDOW, np.uint64)])
    owner = np.concatenate([np.full(REACH, -1), text, np.full(WINDOW, -1)])
    found = []
    for kind in [WINDOW, *(range(1, WINDOW) if short is None else short)]:
        length = GRAM if kind == WINDOW else int(kind)
        marks = mix(gram_hashes(words.hash, length) + np.uint64(kind))
        inside = text[:len(marks)] == text[length - 1:]
        if kind == WINDOW:
            whole = np.flatnonzero(inside)
            at = whole[winnow(marks[whole], text[whole])]
            at = at[count[text[at]] >= WINDOW]
        elif short is None:
            at = np.flatnonzero(inside & (count[text[:len(marks)]] == kind))
        else:
            at = np.flatnonzero(inside)
        if known is not None:
            bit = marks[at] % np.uint64(FILTER_BITS)
            at = at[(known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
        reach = np.arange(-REACH, WINDOW) if kind == WINDOW else np.arange(length)
        place = at[:, None] + reach + REACH
        near = np.where(owner[place] == text[at][:, None], padded[place], np.uint64(0))
        found.append((text[at], np.full(len(at), kind, np.int32), marks[at], (at - words.first[text[at]]).astype(np.int32), near))
    width = np.concatenate([np.full(len(x[0]), x[4].shape[1]) for x in found])
    near = lists(np.concatenate([x[4].ravel() for x in found]).astype(np.int64), np.concatenate([[0], np.cumsum(width)]))
    return count, *[np.concatenate([x[k] for x in found]) for k in range(4)], near


def item_fingerprints(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item_id, kind, mark, at, near`` of all benchmark items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                _, row, kind, mark, place, near = fingerprints(data, offsets, None, None)
                ids = batch.column(0).slice(at, end - at).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(kind), pa.array(mark.astype(np.int64)), pa.array(place), near],
                                                 names=["item_id", "kind", "mark", "at", "near"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(scan, f"item_id {kind}, {_FIELDS}")


def hash_filter(marks: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits with those of all marks set; its size is fixed."""
    bit = F.pmod("mark", F.lit(FILTER_BITS))
    rows = (marks.select(F.shiftright(bit, 6).alias("word"), F.lit(1).cast("long").alias("one"), (bit % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas())
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    known[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint64)
    return known


def document_fingerprints(docs: DataFrame, short: list[int], known: np.ndarray, key: str, text: str) -> DataFrame:
    """``doc_id, n_words, kind, mark, at, near``: those fingerprints that the benchmark may have.

    Each document also has one row of kind 0, which matches nothing, so that none is lost.
    """
    table = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                count, row, kind, mark, place, near = fingerprints(data, offsets, np.array(short, int), table.value)
                texts = np.arange(end - at)
                rows = np.concatenate([texts, row])
                ids = batch.column(0).slice(at, end - at)
                none = lists(np.zeros(0, np.int64), np.zeros(end - at + 1, np.int64))
                own = mix(np.arange(at, end, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(count[rows]), pa.array(np.concatenate([np.zeros(end - at, np.int32), kind])),
                     pa.array(np.concatenate([own, mark]).astype(np.int64)), pa.array(np.concatenate([np.zeros(end - at, np.int32), place])),
                     pa.concat_arrays([none, near])], names=["doc_id", "n_words", "kind", "mark", "at", "near"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"doc_id {kind}, n_words long, {_FIELDS}")


def matched_range(left: str, right: str) -> Column:
    """``first, end`` of the document's words that a hit covers, or null if it is too short."""
    a, b = F.col(f"{left}.near"), F.col(f"{right}.near")

    def run(steps: list[int]) -> Column:
        """How many of these places agree before the first that doesn't; 0 marks a text's end."""
        total = F.lit(0)
        for k in reversed(steps):
            same = (F.get(a, F.lit(k)) == F.get(b, F.lit(k))) & (F.get(a, F.lit(k)) != 0)
            total = F.when(same, total + 1).otherwise(F.lit(0))
        return total

    before, after = run(list(range(REACH - 1, -1, -1))), run(list(range(REACH, REACH + WINDOW)))
    at, kind = F.col(f"{left}.at"), F.col(f"{left}.kind")
    long = F.when((after >= GRAM) & (before + after >= WINDOW), F.struct((at - before).alias("first"), (at + after).alias("end")))
    return F.when(kind == WINDOW, long).when(a == b, F.struct(at.alias("first"), (at + kind).alias("end")))


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """How many words of each document lie in passages of 10 words that a benchmark item has too.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` and ``ranges``, the
    word ranges hit.  An item of fewer than 10 words counts where all of it occurs.  Null and wordless texts have no
    words; they hit nothing and are never hit.  An item without an id marks words but is not listed.
    Document ids must be unique.  Without documents there are no rows; other columns are ignored.
    """
    marks = reliable_checkpoint(item_fingerprints(items, item_key, item_text))
    short = sorted(r[0] for r in marks.where(F.col("kind") < WINDOW).select("kind").distinct().collect())
    found = document_fingerprints(docs, short, hash_filter(marks), key, text)
    hits = found.alias("x").join(
        marks.alias("y"), (F.col("x.mark") == F.col("y.mark")) & (F.col("x.kind") == F.col("y.kind")), "left")
    hit = matched_range("x", "y")
    spans = (hits.select("x.doc_id", "x.n_words", hit.alias("hit"), F.when(hit.isNotNull(), F.col("y.item_id")).alias("item"))
             .groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("hit")).alias("hits"),
                                    F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, x: F.struct((acc["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(acc["end"], x["first"]))).alias("total"),
                                F.greatest(acc["end"], x["end"]).alias("end")), lambda acc: acc["total"])
    return spans.select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.col("hits").alias("ranges"))


def decontaminate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents against all benchmark items."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
