"""The trie of all conversations' beginnings: who shares which first turns, and what sharing them would save.

The trie is built by halves, in the manner of van Emde Boas.  All sequences are cut at half of the greatest depth.  The parts
before the cut form an upper trie; each distinct one gets a name, under which the parts behind it form a
lower trie.  All these tries are half as deep and are cut again together, as rows of one table, so sequences of ``n`` turns
take about ``log2(n)`` steps.  Totals then go the other way: the totals of lower tries are grafted onto the upper tries they hang from.

Turns are compared by SHA-256 of role and text.  Texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import Staging
from tablewright.operators.ranking import global_rank
from tablewright.session import fresh_dir, read_table

#: A beginning that more than one in this many turns belongs to is copied to every executor instead of shuffled to one.
COMMON_SHARE = 10_000
NO_ENDS = hashlib.sha256().hexdigest()
TRIE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def half() -> Column:
    """The block of twice the length that a block lies in."""
    return F.shiftright("block", 1)


def is_upper() -> Column:
    """Whether a block is the first half of that one."""
    return F.col("block") % 2 == 0


def digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def numbered_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, block, digest, size``: each turn's place in its conversation, from 0, a digest of it and its text's bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    items = turns.select(
        F.col(key).alias("conv"), F.col(turn).alias("turn"), F.octet_length(text).cast("long").alias("size"),
        digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    placed = global_rank(items.where("conv is not null"), [F.col("turn").asc_nulls_first(), "digest"], ["conv"], "place")
    return placed.select("conv", (F.col("place") - 1).alias("block"), "digest", "size")


def with_names(tries: DataFrame, beginning: str, staging: Staging, common: int) -> DataFrame:
    """Adds ``name``: the smallest conversation with the same beginning in the same trie.

    Beginnings that more than ``common`` rows share are copied to every executor, so none gathers in one task.
    """
    keys = ["block", "root", beginning]
    names = staging.keep(tries.groupBy(*keys).agg(F.min("conv").alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    near = tries.join(F.broadcast(names.where(F.col("n") > common).drop("n")), keys, "left")
    far = near.where("name is null").drop("name").join(names.where(F.col("n") <= common).drop("n"), keys, "left")
    return near.where("name is not null").unionByName(far).withColumn("name", F.coalesce("name", "conv"))


def paths_by_halves(turns: DataFrame, lowest: int, staging: Staging, common: int) -> DataFrame:
    """Each turn with its node's ``name`` and its parent's, ``root``: the smallest conversations that begin alike up to there."""
    levels = [turns]
    for _ in range(int(turns.agg(F.max("block")).first()[0]).bit_length()):
        upper, lower = (F.max(F.when(side, F.col("digest"))) for side in (is_upper(), ~is_upper()))
        joined = levels[-1].groupBy("conv", half().alias("block")).agg(upper.alias("upper"), lower.alias("lower"))
        levels.append(staging.keep(joined.select(
            "conv", "block", "upper", digest(F.concat("upper", F.coalesce("lower", F.lit(b"")))).alias("digest"))))
    tries = levels.pop().withColumn("root", F.lit(lowest).cast("long"))
    while levels:
        cut = with_names(tries, "upper", staging, common).select("conv", F.col("block").alias("half"), "root", "name")
        halves = levels.pop().withColumn("half", half()).join(cut, ["conv", "half"])
        tries = staging.keep(halves.withColumn("root", F.when(is_upper(), F.col("root")).otherwise(F.col("name"))).drop("half", "name"))
    return staging.keep(with_names(tries, "digest", staging, common))


def grafted_totals(paths: DataFrame, nodes: DataFrame, sums: list[str], staging: Staging) -> DataFrame:
    """The ``sums`` of ``nodes`` added up over each node's subtree, as ``depth, conv_id`` and the totals.

    A node's own value lies on the path of the conversation that names it.  Level by level, what lies in the lower half of a piece of a
    path is handed to its upper half; a node then adds up what has come to it on the paths through it.
    """
    own = nodes.select(F.col("conv_id").alias("conv"), (F.col("depth") - 1).alias("block"), *sums)
    levels = [staging.keep(paths.select("conv", "block", "name").join(own, ["conv", "block"], "left").fillna(0, sums))]
    for _ in range(int(paths.agg(F.max("block")).first()[0]).bit_length()):
        levels.append(staging.keep(levels[-1].groupBy("conv", half().alias("block")).agg(
            *[F.sum(c).alias(c) for c in sums],
            *[F.sum(F.when(is_upper(), 0).otherwise(F.col(c))).alias(f"lower_{c}") for c in sums])))
    pieces = levels.pop().select("*", *[F.lit(0).cast("long").alias(f"below_{c}") for c in sums])
    while levels:
        above = pieces.select("conv", F.col("block").alias("half"), *[f"{part}_{c}" for c in sums for part in ("lower", "below")])
        lower = levels.pop()
        pieces = lower.withColumn("half", half()).join(above.withColumnsRenamed({f"lower_{c}": f"graft_{c}" for c in sums}), ["conv", "half"]).select(
            *lower.columns, *[(F.col(f"below_{c}") + F.when(is_upper(), F.col(f"graft_{c}")).otherwise(0)).alias(f"below_{c}") for c in sums])
    return pieces.groupBy((F.col("block") + 1).alias("depth"), F.col("name").alias("conv_id")).agg(
        *[F.sum(F.col(c) + F.col(f"below_{c}")).alias(c) for c in sums])


def hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv`` values in ascending order, joined by commas, as ``depth, conv_id, ends_sha256``.

    Sorted ids are first joined to pieces wherever they lie; a node's pieces then pass through one hash in order, one at a time.
    """
    node = ["depth", "conv_id"]

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (*node, "conv")))
            pieces = [(*key, [r[2] for r in same]) for key, same in groupby(rows, lambda r: r[:2])]
            yield pa.RecordBatch.from_pylist([{"depth": d, "conv_id": c, "first": ids[0], "piece": ",".join(map(str, ids))} for d, c, ids in pieces],
                                             pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("first", pa.int64()), ("piece", pa.string())]))

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in (*node, "piece"))))
        for (depth, name), same in groupby(rows, lambda r: r[:2]):
            found = hashlib.sha256(next(same)[2].encode())
            for _, _, piece in same:
                found.update(f",{piece}".encode())
            yield pa.RecordBatch.from_pylist([{"depth": depth, "conv_id": name, "ends_sha256": found.hexdigest()}])

    placed = ends.repartitionByRange(*node, "conv").sortWithinPartitions(*node, "conv")
    pieces = placed.mapInArrow(join_ids, "depth long, conv_id long, first long, piece string")
    return pieces.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(hash_pieces, "depth long, conv_id long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.  A node is known by its
    depth and the smallest conversation that begins so.  ``n_convs`` counts all that do.  ``saved_tokens`` is what its subtree saves if a
    shared turn is kept once, in bytes of text.  ``ends_sha256`` is the hash of the ids of conversations that end there.

    Turns are ordered by ``turn``, null first, and repeated turn numbers by content.  A null role or text counts as empty.  Rows without
    an id take no part; ids are whole numbers.  ``conversations`` may list further ids, which have no turns and end at the root.
    Without any id there are no rows.  Other columns are ignored.
    """
    spark = turns.sparkSession
    turns = turns.withColumn(key, F.col(key).cast("long"))
    ids = turns.select(F.col(key).alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(key).cast("long")))
    with Staging(spark, "prefix-trie") as staging:
        ids = staging.keep(ids.where("conv is not null").distinct())
        lowest, n_convs = ids.agg(F.min("conv"), F.count(F.lit(1))).first()
        if not n_convs:
            return spark.createDataFrame([], TRIE)
        placed = staging.keep(numbered_turns(turns, key, turn, role, text))
        n_turns = placed.count()
        path = fresh_dir(spark, "prefix-trie")
        if not n_turns:
            root = ids.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(lowest).cast("long").alias("conv_id"))
            hashed_ids(root).selectExpr("conv_id", "depth", "cast(null as long) as parent_conv_id", f"{n_convs}L as n_convs", "0L as n_children",
                                        "1L as n_leaves", "0L as saved_tokens", "ends_sha256").write.parquet(path)
            return spark.read.schema(TRIE).parquet(path)

        paths = paths_by_halves(placed, lowest, staging, n_turns // COMMON_SHARE)
        found = staging.keep(paths.groupBy((F.col("block") + 1).alias("depth"), F.col("name").alias("conv_id")).agg(
            F.min("root").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size")))
        children = found.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(F.count(F.lit(1)).alias("n_children"))
        nodes = staging.keep(found.join(children, ["depth", "conv_id"], "left").fillna(0, ["n_children"]).withColumns({
            "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}))
        totals = grafted_totals(paths, nodes, ["n_leaves", "saved_tokens"], staging)

        last = paths.groupBy("conv").agg(F.max(F.struct((F.col("block") + 1).alias("depth"), "name")).alias("last"))
        ends = ids.join(last, "conv", "left").select(
            "conv", F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.name", F.lit(lowest)).alias("conv_id"))
        root = nodes.agg(F.lit(0).cast("long").alias("depth"), F.lit(lowest).cast("long").alias("conv_id"), F.lit(n_convs).cast("long").alias("n_convs"),
                         F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        # One row per node from each side; together they fill all columns.
        parts = [nodes.drop("size", "n_leaves", "saved_tokens"), totals, root, hashed_ids(ends)]
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part, allowMissingColumns=True)
        merged.groupBy("conv_id", "depth").agg(
            *[F.max(c).alias(c) for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256")).write.parquet(path)
    return spark.read.schema(TRIE).parquet(path)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the conversations table."""
    return prefix_trie(read_table(spark, tables_dir, "conversations"))
