"""Session helpers: building a session, locating tables and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablewright") -> SparkSession:
    """A session with AQE on and the web UI off, as the jobs expect."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; it is read from the
    session.  In local mode, where it is commonly unset, a fresh folder is made and
    registered so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application folder to the directory it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable output folder under the shared checkpoint root, for staged tables.

    Stable names make reruns overwrite what an earlier (possibly stopped) run left.
    """
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "tablewright", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused output folder under the shared checkpoint root."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
