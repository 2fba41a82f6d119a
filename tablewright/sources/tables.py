"""Catalog staging tables: named tables between the steps of a job.

Every version of a table has a folder of its own under the shared work folder.  It is written in full before the name is
switched to it, so the next step reads what was written rather than re-running the lineage, a stopped run leaves the
last version in place, and frames that read an earlier version stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import fresh_dir


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as the new version of catalog table ``name`` and returns that version."""
    spark = df.sparkSession
    path = fresh_dir(spark, "catalog", name)
    df.write.parquet(path)
    # Only the name is dropped; the files of a table with a path of its own stay.
    drop_tables(spark, [name])
    spark.catalog.createTable(name, path, "parquet", df.schema)
    return spark.read.schema(df.schema).parquet(path)


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drops the names of spent staging tables; frames that read them stay readable."""
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS `{n}`")


def materialize(spark: SparkSession, fn: Callable[..., dict[str, DataFrame]], inputs: Sequence[str],
                drop: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Loads the named tables, applies ``fn``, saves each table that it returns, then drops the spent ones.

    A step may replace a table that it reads: the new version lies beside the old one.
    """
    outputs = fn(*[spark.table(n) for n in inputs])
    written = {n: save_table(df, n) for n, df in outputs.items()}
    drop_tables(spark, drop)
    return written
