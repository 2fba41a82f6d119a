"""Cleans a corpus for training: toxic texts, near copies and benchmark passages go, then
sources are mixed to their shares and the result is dealt to shards.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as Parquet and read again as
the next stage's documents, so a stage that fails can be run again on its own.  The first stage gives every
row a key, by which the others tell rows apart, and the last one drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.sharding import rendezvous_shard
from tablewright.llm.toxicity import without_toxic
from tablewright.session import fresh_dir, read_table

SHARDS = 24
#: Texts with this score or more go.  On labelled rows kept out of the fit it loses about one clean text in 500.
TOXIC = 0.2
#: The key of a row between the first stage and the last, as ids may be null or repeated.
ROW = "__corpus_row"
#: The same key in a table that is joined to the documents; neither name is one that documents have.
FOUND = "__corpus_row_found"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic, each row with a key of its own."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"), TOXIC).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: runs of five words that overlap by 80% or more.

    The one with the smallest id stays; null ids come last.
    """
    groups = near_duplicates(docs, key=ROW).select(F.col("doc_id").alias(FOUND), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
    kept = docs.select("doc_id", ROW).join(groups, F.col(ROW) == F.col(FOUND)).groupBy("component_id").agg(first.alias(FOUND))
    return docs.join(kept, F.col(ROW) == F.col(FOUND), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that share no passage of ten words with a benchmark item."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"), key=ROW).where("contaminated")
    return docs.join(found.select(F.col("doc_id").alias(FOUND)), F.col(ROW) == F.col(FOUND), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as many times as the mix of its source takes it."""
    copies = mix_sources(docs, [1.0, 2.0, 3.0], key=ROW).where("copies > 0").select(F.col("doc_id").alias(FOUND), F.col("copies").alias("__corpus_copies"))
    return (docs.join(copies, F.col(ROW) == F.col(FOUND))
            .withColumn("__corpus_copy", F.explode(F.sequence(F.lit(1).cast("long"), "__corpus_copies"))).select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard; rows of one id share one, and those without an id are dealt by their row's key."""
    key = F.coalesce("doc_id", F.col(ROW).cast(docs.schema["doc_id"].dataType))
    return docs.withColumn("shard", rendezvous_shard(key, [1.0] * SHARDS).cast("int")).drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the documents table to sharded documents."""
    docs, root = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
