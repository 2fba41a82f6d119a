"""File readers and writers.

Readers accept a declared schema (no inference pass over the data) and any URI that
Hadoop understands; writers overwrite, so a rerun after a stop replaces partial
output.  XML uses the reader and writer built into Spark 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None,
             header: bool = True, infer: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """CSV from a file, folder or glob.

    With ``schema`` no inference runs; without it ``infer=False`` reads every column
    as a string.  ``columns`` keeps only those columns (pruned at the scan).
    """
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    df = reader.csv(uri)
    return df.select(*columns) if columns else df


def read_json_lines(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line, typed by ``schema``."""
    return spark.read.schema(schema).json(uri)


def read_xml(spark: SparkSession, uri: str, schema: T.StructType, row_tag: str = "row") -> DataFrame:
    """One row per ``row_tag`` element, fields typed by ``schema``."""
    return spark.read.schema(schema).option("rowTag", row_tag).xml(uri)


def read_parquet(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet files of a folder, with an optional declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(uri)


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per text line (``value``), with the file name it came from."""
    return spark.read.text(uri).withColumn("file_name", F.col("_metadata.file_name"))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              **options) -> DataFrame:
    """A whole database table; with ``partition_column`` the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A small literal table (rate bands, status lookups)."""
    return spark.createDataFrame(list(rows), schema)


def read_folder(spark: SparkSession, folder: str, schema: T.StructType, row_tag: str = "row",
                formats: Sequence[str] = ("csv", "json", "xml")) -> DataFrame:
    """Every CSV, JSON Lines and XML file of a folder as one table.

    Files are found by extension under ``folder`` (any depth).  A format with no
    files is skipped.  Rows are tagged with ``_format_rank`` (position of the format
    in ``formats``) and ``_file_name`` so that "first" can be stated exactly.
    """
    parts = []
    for rank, fmt in enumerate(formats):
        pattern = {"csv": "*.csv", "json": "*.json", "xml": "*.xml"}[fmt]
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option(
            "pathGlobFilter", pattern)
        try:
            if fmt == "csv":
                df = (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                      .option("ignoreTrailingWhiteSpace", "false").csv(folder))
            elif fmt == "json":
                df = reader.json(folder)
            else:
                df = reader.option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false").xml(folder)
        except Exception as err:  # a format without files
            if "PATH_NOT_FOUND" in str(err) or "Unable to infer" in str(err) or "UNABLE_TO_INFER" in str(err):
                continue
            raise
        parts.append(df.withColumn("_format_rank", F.lit(rank)).withColumn(
            "_file_name", F.col("_metadata.file_name")))
    if not parts:
        return spark.createDataFrame([], schema.add("_format_rank", "int").add("_file_name", "string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def concat(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; columns absent from a frame are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def write_csv(df: DataFrame, uri: str, single_file: bool = False) -> str:
    """CSV with header, overwriting; values are written as they are (no trimming).

    ``single_file`` gathers one part (small outputs only).
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(uri))
    return uri


def write_parquet(df: DataFrame, uri: str, partition_by: Sequence[str] = ()) -> str:
    """Parquet, overwriting, optionally partitioned."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(uri)
    return uri


def write_json_lines(df: DataFrame, uri: str) -> str:
    """One JSON object per line, overwriting."""
    df.write.mode("overwrite").json(uri)
    return uri


def write_xml(df: DataFrame, uri: str, row_tag: str = "row", root_tag: str = "root") -> str:
    """XML as ``<root><row>...</row></root>`` documents, overwriting."""
    df.write.mode("overwrite").option("rowTag", row_tag).option("rootTag", root_tag).xml(uri)
    return uri


def write_lines(df: DataFrame, uri: str, line: Column) -> str:
    """Text output, one line per row, formatted by the ``line`` expression."""
    df.select(line.alias("value")).write.mode("overwrite").text(uri)
    return uri


def write_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Replaces a database table."""
    w = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for k, v in options.items():
        w = w.option(k, v)
    w.save()
