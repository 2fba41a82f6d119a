"""Exact top-k inner-product search in an impact-ordered index.

Vectors are quantised to whole numbers and indexed in blocks.  A block's postings, one for each
component that is not zero, are grouped into segments by the size of the component, largest first.
A block of queries works through the segments in that order and adds up partial scores of all
vectors.  What is left of a vector, and of the query in the same places, bounds what the remaining segments
can still add.  As soon as the bounds prove that few enough vectors can be among a query's best, or after the
last segment, those vectors are scored in full.

All queries first search one block.  The scores found there are a floor: vectors of other blocks that cannot reach it
need no further segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table, reliable_checkpoint

#: Components are counted in 64ths.
SCALE = 64
#: The largest whole number below 2^63 that a double can hold.  Larger components and scores count as this large.
LARGEST = (1 << 63) - 1024
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024
#: Segments end at components of these sizes, as shares of a block's largest one.
SEGMENT_SHARES = (0.25, 0.15, 0.1, 0.07, 0.04)
#: The search stops when at most this share of a block's vectors is still possible per query.
POSSIBLE_SHARE = 0.04

_BLOCK = "block long, ids binary, vectors binary, dims int, segments binary, slots binary, columns binary"


def quantised(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """``(positions of usable vectors, their whole-number components)``, short ones filled up with zeros."""
    usable = [k for k, v in enumerate(vectors) if v is not None and np.isfinite(np.asarray(v, float)).all()]
    width = max((len(vectors.iloc[k]) for k in usable), default=0)
    out = np.zeros((len(usable), width), np.int64)
    for row, k in enumerate(usable):
        with np.errstate(over="ignore"):
            own = np.floor(np.asarray(vectors.iloc[k], float) * SCALE)
        out[row, :len(own)] = np.clip(own, -LARGEST, LARGEST)
    return np.array(usable, np.int64), out


def impact_order(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first posting of each segment, vector of each posting, component of each posting)``."""
    slot, column = np.nonzero(vectors)
    size = np.abs(vectors[slot, column])
    limits = np.array([share * size.max(initial=0) for share in SEGMENT_SHARES])
    segment = (size[:, None] < limits).sum(axis=1)
    by = np.argsort(segment, kind="stable")
    return np.searchsorted(segment[by], np.arange(len(limits) + 2)), slot[by].astype(np.int32), column[by].astype(np.int32)


def build_index(vectors: DataFrame, key: str, vector: str, per_block: int) -> DataFrame:
    """Blocks of about ``per_block`` vectors in impact order, numbered from 0; unusable vectors are left out."""
    blocks = max(1, -(-vectors.count() // per_block))

    def build(block: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        usable, whole = quantised(pdf["vector"])
        segments, slots, columns = impact_order(whole)
        ids = pdf["id"].to_numpy(np.int64)[usable]
        cells = (block[0], ids, whole, whole.shape[1], segments.astype(np.int64), slots, columns)
        return pd.DataFrame([[x.tobytes() if isinstance(x, np.ndarray) else x for x in cells]],
                            columns=["block", "ids", "vectors", "dims", "segments", "slots", "columns"])

    return vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).groupBy(
        F.pmod(F.xxhash64("id"), F.lit(blocks))).applyInPandas(build, _BLOCK)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows, at most ``LARGEST`` in size."""
    out = np.einsum("ij,ij->i", queries, vectors)
    most = np.einsum("ij,ij->i", np.abs(queries.astype(float)), np.abs(vectors.astype(float)))
    for row in np.flatnonzero(most >= 2.0 ** 62):  # these might not fit 64 bits
        exact = sum(int(a) * int(b) for a, b in zip(queries[row], vectors[row]))
        out[row] = max(-LARGEST, min(LARGEST, exact))
    return out


def best_in_block(ids: np.ndarray, vectors: np.ndarray, index: tuple[np.ndarray, ...], query_ids: np.ndarray, queries: np.ndarray, k: int,
                  floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector id, score)`` of each query's ``k`` best vectors of a block, ties to smaller ids.

    Vectors that score less than the query's ``floor`` may be left out.
    """
    segments, slots, columns = index
    width = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
    whole, asked = vectors.astype(float), queries.astype(float)
    scores = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids
    least = np.full(len(queries), -np.inf) if floor is None else floor.astype(float)
    # Sums of doubles are off by at most this much.
    rounding = 1e-14 * width * np.linalg.norm(asked, axis=1)[:, None] * np.linalg.norm(whole, axis=1)
    left, possible = whole.copy(), ~own
    for start, end in zip(segments[:-1], segments[1:]):
        part = np.zeros_like(whole)
        part[slots[start:end], columns[start:end]] = whole[slots[start:end], columns[start:end]]
        left[slots[start:end], columns[start:end]] = 0
        scores += asked @ part.T
        # By Cauchy and Schwarz, over the places that are left; a little more, for rounding.
        slack = np.sqrt((asked * asked) @ (left != 0).T) * np.linalg.norm(left, axis=1) * (1 + 1e-9) + rounding
        if len(ids) - 1 > k:
            sure = np.where(own, -np.inf, scores - slack)
            least = np.maximum(least, np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k])
        # Scores beyond the largest are equal, so they don't rule each other out.
        least = np.where(least <= -LARGEST, -np.inf, np.minimum(least, LARGEST))
        possible = (scores + slack >= (least - 1e-15 * np.abs(least))[:, None]) & ~own
        if possible.sum() <= POSSIBLE_SHARE * possible.size:
            break
    query, member = np.nonzero(possible)
    exact = inner_products(queries[query], vectors[member])
    by = np.lexsort((ids[member], -exact, query))
    query, member, exact = query[by], member[by], exact[by]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[member[rank < k]], exact[rank < k]


def best_of_row(row: dict, k: int) -> tuple[np.ndarray, ...]:
    """``(query ids, query, vector id, score)`` for a block of queries and a block of the index in one row."""
    ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
    whole = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["dims"])
    asks = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), row["query_dims"])
    order = (np.frombuffer(row["segments"], np.int64), np.frombuffer(row["slots"], np.int32), np.frombuffer(row["columns"], np.int32))
    floor = np.frombuffer(row["floor"], np.int64) if row.get("floor") else None
    return query_ids, *best_in_block(ids, whole, order, query_ids, asks, k, floor)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as a row holds whole blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
          per_block: int = VECTORS_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product per query.

    Components are counted in whole 64ths, rounded down.  A query is not compared with the vector of its own id.  Ties go to the
    smaller id, and queries with fewer than ``k`` others return them all.  Vectors that are null, or hold a null or a
    number that is not finite, take no part; shorter ones count as if filled up with zeros.  Ids must be
    unique whole numbers.  Without vectors or queries there are no rows; other columns are ignored.
    """
    index = reliable_checkpoint(build_index(vectors, key, vector, per_block).where("length(ids) > 0"))
    asked = build_index(queries, key, vector, queries_per_block).where("length(ids) > 0").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("dims").alias("query_dims"))

    def add_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            query_ids, query, _, score = best_of_row(row, k)
            floor = np.full(len(query_ids), -LARGEST)
            last = np.searchsorted(query, np.arange(len(query_ids)), "right") - 1
            full = np.bincount(query, minlength=len(query_ids)) == k
            floor[full] = score[last[full]]
            yield pa.RecordBatch.from_pylist([{c: row[c] for c in ("query_ids", "queries", "query_dims")} | {"floor": floor.tobytes()}], schema=kinds)

    kinds = pa.schema([("query_ids", pa.binary()), ("queries", pa.binary()), ("query_dims", pa.int32()), ("floor", pa.binary())])
    # A single block of the index goes to all queries.
    first = F.broadcast(index.orderBy("block").limit(1))
    asked = reliable_checkpoint(asked.join(first).mapInArrow(add_floor, "query_ids binary, queries binary, query_dims int, floor binary"))
    # Queries, the smaller side, are sent to the blocks of the index; a block itself moves once.
    last_block = index.agg(F.max("block")).first()[0] or 0
    visits = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_block).cast("long"))))
    pairs = visits.join(index, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            query_ids, query, found, score = best_of_row(row, k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
