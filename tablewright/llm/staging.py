"""Intermediate tables of an operator that starts several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import fresh_dir


class Staging:
    """Tables in a new folder of the shared checkpoint folder, all deleted when the ``with`` block ends.

    A table is written once and read from there on, so lost executors never cost the steps before it.  What the block returns
    must not read these tables later.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, fresh_dir(spark, name), 0

    def __enter__(self) -> Staging:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` as written to the folder."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
