"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of ``n`` words.  For each of 128 hash functions it
keeps the smallest hash of its set.  Groups of four such minima are the keys under which
similar documents meet; of each minimum, only the two lowest bits stay, packed into
four 64-bit words per document.  Counting equal bit pairs estimates how similar two documents
are, once the quarter of pairs that agree by chance is allowed for.  Pairs that the estimate cannot rule
out are compared on their full sets.

At a similarity of 0.8 a pair shares no key with a chance of 5 in 10^8, and the estimate
is off by 0.04 (one standard deviation), of which ``MARGIN`` allows six.

Equal sets are one class from the start, whatever their number.  Within a key, every class
is first compared with one hub alone: the class that shares its keys with the most others, which is
the original rather than one of its variants.  A large group thus costs as
many comparisons as it has members.  Classes of one key that are still in different
components are then joined by what they changed against their hub: two that are similar although one of them
is not similar to the hub share some of their rarest changes (see ``pairs_by_changes``).  Variants of one
text that are each too different from all others share none there, and form no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.textscan import SPACED, lists, mix, scan_words, shingles, text_slices
from tablewright.session import read_table, reliable_checkpoint

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
MARGIN = 0.25
#: A table of ids with at most this many rows may be copied to every executor.
BROADCAST_IDS = 1_000_000
_SIGNATURE = [f"s{k}" for k in range(HASHES * 2 // 64)]

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every hash function (row) the smallest hash of each set (column)."""
    low = hashes.astype(np.uint32)
    out, work = np.empty((HASHES, len(starts)), np.uint32), np.empty_like(low)
    for k in range(HASHES):
        np.multiply(low, _FACTORS[k], out=work)
        np.add(work, _OFFSETS[k], out=work)
        np.minimum.reduceat(work, starts, out=out[k])
    return out


def packed(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima of each set, 32 to a 64-bit word."""
    two = (low & np.uint32(3)).astype(np.uint64).reshape(len(_SIGNATURE), 32, -1)
    return np.bitwise_or.reduce(two << (2 * np.arange(32, dtype=np.uint64))[:, None], axis=1)


def band_keys(low: np.ndarray) -> np.ndarray:
    """A hash of each band's minima and its number, one row per set."""
    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], low.shape[1], axis=1)
    for row in low.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + row)
    return key.T


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def sketch_documents(docs: DataFrame, n: int, key: str, text: str) -> DataFrame:
    """Per document: the size of its set, two sums that identify the set, signature and band keys."""
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_slices(batch.column(1)):
                hashes, first = shingles(scan_words(data, offsets, SPACED), n)
                sets = [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                full = np.flatnonzero(np.diff(first))
                size, one, two = np.zeros((3, end - at), np.int64)
                size[:] = [len(x) for x in sets]
                one[:] = [x.sum(dtype=np.uint64).astype(np.int64) for x in sets]
                two[:] = [mix(x).sum(dtype=np.uint64).astype(np.int64) for x in sets]
                signature, bands, counts = np.zeros((len(_SIGNATURE), end - at), np.uint64), np.zeros(0, np.int64), np.zeros(end - at, np.int64)
                if len(full):
                    low = minima(hashes, first[full])
                    signature[:, full] = packed(low)
                    bands, counts[full] = band_keys(low).ravel().astype(np.int64), BANDS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), pa.array(size), pa.array(one), pa.array(two),
                     *[pa.array(x.astype(np.int64)) for x in signature],
                     lists(bands, np.concatenate([[0], np.cumsum(counts)]))],
                    names=["doc_id", "n_shingles", "sum1", "sum2", *_SIGNATURE, "bands"])

    words = ", ".join(f"{s} long" for s in _SIGNATURE)
    return docs.select(key, text).mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, sum1 long, sum2 long, {words}, bands array<long>")


def estimated_similarity(left: str, right: str) -> Column:
    """The similarity that the share of equal bit pairs stands for, chance agreement taken off."""
    differing = F.lit(0)
    for s in _SIGNATURE:
        bits = F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    agreeing = F.lit(1.0) - differing / F.lit(float(HASHES))
    return (agreeing - F.lit(0.25)) / F.lit(0.75)


def texts_of(ids: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_id, _text`` of the documents in ``ids``, a checkpointed table with a column ``id``."""
    ids = ids.select(F.col("id").alias("_known")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(ids, F.col("_id") == F.col("_known"), "left_semi")


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(column):
        hashes, first = shingles(scan_words(data, offsets, SPACED), n)
        for a, b in zip(first[:-1], first[1:]):
            yield distinct(hashes[a:b])


def with_texts(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs ``a, b``, a checkpointed table, with both texts in front."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, key, text)
    return (pairs.join(texts.withColumnRenamed("_text", "text_a"), F.col("a") == F.col("_id")).drop("_id")
            .join(texts.withColumnRenamed("_text", "text_b"), F.col("b") == F.col("_id")).drop("_id")
            .select("text_a", "text_b", *pairs.columns))


def similar_pairs(pairs: DataFrame, docs: DataFrame, n: int, percent: int, key: str, text: str) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets share ``percent`` of their union."""
    pairs = reliable_checkpoint(pairs.select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(shingle_sets(batch.column(0), n), shingle_sets(batch.column(1), n)):
                union = len(distinct(np.concatenate([one, two])))
                keep.append(100 * (len(one) + len(two) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return with_texts(pairs, docs, key, text).mapInArrow(compare, f"a {kind}, b {kind}")


def changes(members: DataFrame, docs: DataFrame, n: int, key: str, text: str) -> DataFrame:
    """One row per run of words that only one of hub ``a`` and member ``b`` has: ``hub, id, component, size,
    hub_size, changed, run``, where a run that the member lacks is counted as its complement."""
    kind = members.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (hub, own) in enumerate(zip(shingle_sets(batch.column(0), n), shingle_sets(batch.column(1), n))):
                runs = np.concatenate([np.setdiff1d(own, hub, True), ~np.setdiff1d(hub, own, True)]).astype(np.int64)
                same = batch.select(["a", "b", "component"]).take(pa.array(np.full(len(runs), k)))
                numbers = [pa.array(np.full(len(runs), x)) for x in (len(own), len(hub), len(runs))]
                yield pa.RecordBatch.from_arrays([*same.columns, *numbers, pa.array(runs)],
                                                 names=["hub", "id", "component", "size", "hub_size", "changed", "run"])

    return with_texts(members, docs, key, text).mapInArrow(
        compare, f"hub {kind}, id {kind}, component {kind}, size long, hub_size long, changed long, run long")


def pairs_by_changes(members: DataFrame, docs: DataFrame, n: int, percent: int, key: str, text: str) -> DataFrame:
    """Pairs ``a, b`` of members of one hub that may share ``percent`` of their union across components.

    Two sets of sizes s and t are similar enough if they differ in at most q (s + t) runs, with
    q = (100 - percent) / (100 + percent).  They differ where their changes against the hub differ.  A member
    that is not linked with the hub has more than q (s + hub) changes, so a partner must share some of them:
    at least ``common`` = (changes of both - q (s + t)) / 2.  With changes in one order for all members, here from the
    rarest, the two then have one in common before the last ``common - 1`` of each.  A variant's own new words come first
    in that order, and they fill this part unless the two are close.
    """
    more, less = 100 + percent, 100 - percent
    runs = reliable_checkpoint(changes(reliable_checkpoint(members), docs, n, key, text))
    often = runs.groupBy("hub", "run").agg(
        F.count(F.lit(1)).alias("times"), (F.min("component") != F.max("component")).alias("across"))
    placed = runs.join(often, ["hub", "run"]).withColumn(
        "before", F.row_number().over(Window.partitionBy("hub", "id").orderBy("times", "run")) - 1)
    # The part to look at if the partner is not linked with the hub, and if it is.
    placed = placed.where("across").withColumns({
        "apart": more * F.col("changed") > less * (F.col("size") + F.col("hub_size")),
        "early": 2 * more * F.col("before") < more * F.col("changed") + less * (F.col("size") - F.col("hub_size"))})
    late = 2 * more * F.col("before") <= more * F.col("changed") + less * (F.col("size") + F.col("hub_size"))
    placed = reliable_checkpoint(placed.where(F.col("early") | (F.col("apart") & late)))
    x, y = placed.where("early").alias("x"), placed.where("apart").alias("y")
    common = more * (F.col("x.changed") + F.col("y.changed")) - less * (F.col("x.size") + F.col("y.size"))
    return (x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.run") == F.col("y.run"))
                   & (F.col("x.component") != F.col("y.component")) & (F.col("y.early") | ~F.col("x.apart"))
                   & (common <= 2 * more * (F.col("x.changed") - F.col("x.before")))
                   & (common <= 2 * more * (F.col("y.changed") - F.col("y.before"))))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents whose sets share ``percent`` of their union are linked; ``component_id`` is the smallest
    id that links lead to, and the document with that id is kept.  A text of fewer than ``n`` words is the
    set of all its words in one run.  A null text, or one without words, has an empty set and is linked with nothing.
    Ids must be unique and not null.  A table without rows gives no rows; other columns are ignored.
    """
    sketches = reliable_checkpoint(sketch_documents(docs, n, key, text))
    same = ["n_shingles", "sum1", "sum2"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("a"))
    heads = sketches.join(classes.select("a"), F.col("doc_id") == F.col("a"), "left_semi")
    signatures = heads.select("doc_id", *_SIGNATURE)
    members = heads.select("doc_id", F.explode("bands").alias("band"))

    # A key that only one class has links nothing.
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = reliable_checkpoint(members.join(shared, "band"))
    fame = met.groupBy("doc_id").agg(F.sum("n").alias("fame"))
    hubs = met.join(fame, "doc_id").groupBy("band").agg(F.max(F.struct("fame", "doc_id"))["doc_id"].alias("hub"))
    met = reliable_checkpoint(met.join(hubs, "band"))
    pairs = met.where("hub != doc_id").select(
        F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")).distinct()
    likely = (pairs.join(signatures.alias("x"), F.col("a") == F.col("x.doc_id"))
              .join(signatures.alias("y"), F.col("b") == F.col("y.doc_id"))
              .where(estimated_similarity("x", "y") >= percent / 100 - MARGIN).select("a", "b"))
    links = reliable_checkpoint(similar_pairs(likely, docs, n, percent, key, text))
    groups = connected_components(links)

    # Keys whose classes are not all in one component yet: compare across components.
    placed = met.where("n > 2").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "band", "hub", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    members = placed.join(split.select("band"), "band").where("hub != doc_id").select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b"), "component").distinct()
    across = pairs_by_changes(members, docs, n, percent, key, text).join(pairs, ["a", "b"], "left_anti")
    more = reliable_checkpoint(similar_pairs(across, docs, n, percent, key, text))
    groups = connected_components(links.union(more)) if more.take(1) else groups

    rooted = classes.join(groups, F.col("a") == F.col("id"), "left").select(
        *same, F.coalesce("component", "a").alias("component"))
    return (sketches.select("doc_id", *same).join(rooted, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, linked where runs of four words overlap by 80% or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n=4)
