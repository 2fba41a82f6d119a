"""Removing repeated runs of lines by content-defined chunks.

A text's lines are cut into chunks after every line at which a hash of it and the two lines before
it takes one of a few values.  Where a chunk ends thus depends on nearby lines alone, and lines put in or taken out elsewhere
don't shift it.  Chunks that occur again anywhere are removed as a whole.  What else is repeated, across the
ends of chunks or in parts of them, is found by comparing all windows of the least length that counts
as a run, except those inside removed chunks: lines are in a repeated run exactly if they are in a repeated window.
Equal means an equal SHA-256 digest.  Everything is built of column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table, reliable_checkpoint

#: One line in so many ends a chunk, on average.
LINES_PER_CHUNK = 4


def line_chunks(docs: DataFrame, per_chunk: int, key: str, text: str, min_lines: int = 2) -> DataFrame:
    """``doc_id, first, last, body, mark, windows``: all chunks by their lines, and a digest of each.

    ``windows`` has a digest of the ``min_lines`` lines from each line of the chunk on, null where the text ends before.
    """
    cut = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), F.split(text, "\n", -1).alias("lines"))
    window = F.col("lines")
    for k in range(1, min_lines):
        window = F.zip_with(window, F.slice("lines", F.lit(k + 1), F.size("lines")), lambda x, y: F.concat(x, F.lit("\n"), y))
    # Columns of their own, as an expression inside a lambda would be worked out again for every line.
    hashed = cut.select("doc_id", "lines", F.transform("lines", lambda x: F.xxhash64(x)).alias("h"),
                        F.transform(window, digest).alias("windows"))
    none = F.array(F.lit(None).cast("long"))
    before = F.zip_with(F.concat(none, none, "h"), F.concat(none, "h"), lambda x, y: F.xxhash64(x, y))
    rolling = F.zip_with(before, "h", lambda x, y: F.xxhash64(x, y))
    ends = F.transform(rolling, lambda x, i: F.when(F.pmod(x, F.lit(per_chunk)) == 0, i + 1))
    ends = F.filter(F.slice(ends, F.lit(1), F.size("h") - 1), lambda i: i.isNotNull())
    rows = hashed.select("doc_id", "lines", "windows", F.concat(ends, F.array(F.size("h"))).alias("ends"))
    rows = rows.select("doc_id", "lines", "windows", "ends", F.posexplode("ends").alias("k", "last"))
    first = F.when(F.col("k") == 0, 1).otherwise(F.get("ends", F.col("k") - 1) + 1)
    rows = rows.select("doc_id", "lines", "windows", first.alias("first"), "last")
    part = F.col("last") - F.col("first") + 1
    return rows.select("doc_id", "first", "last", F.array_join(F.slice("lines", F.col("first"), part), "\n").alias("body"),
                       F.slice("windows", F.col("first"), part).alias("windows")).select(
        "doc_id", "first", "last", "body", digest(F.col("body")).alias("mark"), "windows")


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text, as bytes."""
    return F.unhex(F.sha2(text, 256))


def with_origin(spans: DataFrame) -> DataFrame:
    """Adds ``again``: whether the same ``mark`` occurs before, by id and then by line, without sharing lines."""
    origins = spans.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first")).alias("origin")).where("n > 1")
    again = (F.col("doc_id") != F.col("origin.doc_id")) | (F.col("first") > F.col("origin.first") + F.col("last") - F.col("first"))
    return spans.join(reliable_checkpoint(origins), "mark", "left").withColumn(
        "again", F.coalesce(again, F.lit(False))).drop("n", "origin")


def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2, per_chunk: int = LINES_PER_CHUNK,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every text without runs of lines that occurred before.

    All runs of at least ``min_lines`` lines go that the texts have before, by id and then by line, without
    sharing lines with them.  The first occurrence of every line thus stays.  A null text stays null and has no lines; an
    empty one has one empty line.  Ids must be unique and not null.  A table
    without rows gives no rows; other columns are ignored.
    """
    chunks = reliable_checkpoint(line_chunks(docs, per_chunk, key, text, min_lines).drop("body"))
    long = F.col("last") - F.col("first") + 1 >= min_lines
    marked = reliable_checkpoint(with_origin(chunks.where(long)).drop("mark").unionByName(
        chunks.where(~long).drop("mark").withColumn("again", F.lit(False))))
    # A removed chunk's own windows are known to be repeated; those that reach beyond its end are not.
    windows = marked.select("doc_id", F.col("first").alias("start"), "last", "again", F.posexplode("windows").alias("k", "mark")).select(
        "doc_id", (F.col("start") + F.col("k")).alias("first"), F.col("last").alias("end"), "again", "mark").where(
        F.col("mark").isNotNull() & (~F.col("again") | (F.col("first") + min_lines - 1 > F.col("end"))))
    windows = with_origin(windows.select("doc_id", "first", (F.col("first") + min_lines - 1).alias("last"), "mark"))
    gone = marked.where("again").select("doc_id", "first", "last").union(windows.where("again").select("doc_id", "first", "last"))
    gone = gone.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("gone"))
    texts = docs.select(F.col(key).alias("doc_id"), F.split(text, "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(1), F.size("lines")), "gone")
    return texts.join(gone, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
            F.transform(left, lambda i: F.get("lines", i - 1))), "\n").alias("text"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without runs of lines that an earlier document, or an earlier part, has too."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
