"""Structured Streaming over arriving flight records.

Both jobs read Parquet files of delivered records as a file stream (new files are
new arrivals), keep their progress in a checkpoint folder, and can be stopped and
restarted without losing or double-counting records.

* ``daily_delays`` keeps, per flight date and origin, the count of legs, the
  cancelled legs and the mean departure delay.  A record counts only if it arrived
  before midnight starting the eighth day after its flight date; re-deliveries of
  a leg count once.  State is bounded by a watermark on the flight date.
* ``dedupe_sink`` appends each leg once to a Parquet table, however late a
  re-delivery arrives.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.flights import FLIGHT_SCHEMA
from tablewright.session import work_dir

LATE_DAYS = 8
# Version of the streaming plans; part of the checkpoint folder name, so a changed
# plan starts from fresh state instead of restoring state it cannot read.
STATE_VERSION = "v1"


def record_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Flight records as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def counted_records(records: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Records that arrived in time, one per leg, with their flight date.

    The watermark on the flight date lets Spark forget a leg's dedupe state once no
    record of that date can still count.
    """
    dated = records.withColumn("flight_date", F.make_date("Year", "Month", "DayofMonth")).withColumn(
        "flight_ts", F.col("flight_date").cast("timestamp"))
    on_time = dated.where(F.col("received_at") < F.date_add(F.col("flight_date"), late_days).cast("timestamp_ntz"))
    return (on_time.withWatermark("flight_ts", f"{late_days} days")
            .dropDuplicates(["leg_id", "flight_ts"]))


def daily_delay_updates(records: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """The streaming aggregate per (flight_date, Origin)."""
    legs = counted_records(records, late_days)
    return legs.groupBy("flight_date", "Origin").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum((F.col("Cancelled") == 1).cast("long")).alias("cancelled"),
        F.avg(F.when(~F.isnan("DepDelay"), F.col("DepDelay"))).alias("mean_dep_delay"))


def start_daily_delays(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the aggregate; each micro-batch writes its updated groups to
    ``out_dir/epoch=<id>``, overwriting that epoch, so a replayed batch is idempotent."""
    updates = daily_delay_updates(record_stream(spark, source, files_per_batch))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch_id}"))

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result: the latest written value of every group."""
    try:
        epochs = spark.read.parquet(out_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], "flight_date date, Origin string, legs long, cancelled long, "
                                             "mean_dep_delay double")
        raise
    latest = epochs.groupBy("flight_date", "Origin").agg(
        F.max_by(F.struct("legs", "cancelled", "mean_dep_delay"), "epoch").alias("v"))
    return latest.select("flight_date", "Origin", "v.legs", "v.cancelled", "v.mean_dep_delay")


def _table_glob(tables_dir: str) -> str:
    # A file stream watches a folder or a glob; the glob selects the flight table file.
    return os.path.join(tables_dir, "flight_legs.parquet*")


def folder_tag(tables_dir: str) -> str:
    """A name for a table folder's own state: its last part and a checksum of its full path."""
    path = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return f"{os.path.basename(os.path.normpath(path))}-{zlib.crc32(path.encode()):08x}"


def daily_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the daily aggregate over the delivered records until caught up, then
    returns the result table."""
    tag = folder_tag(tables_dir)
    out_dir = work_dir(spark, "stream_daily_delays", STATE_VERSION, tag, "out")
    q = start_daily_delays(spark, _table_glob(tables_dir), out_dir,
                           work_dir(spark, "stream_daily_delays", STATE_VERSION, tag, "checkpoint"))
    q.awaitTermination()
    return read_daily_delays(spark, out_dir)


def start_dedupe_sink(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Appends every leg once to the Parquet table at ``sink``.

    Dedupe state is kept for every leg ever seen (no watermark), so a re-delivery
    is dropped however late it comes; the file sink's commit log makes appends
    exactly-once across restarts.
    """
    legs = record_stream(spark, source, files_per_batch).dropDuplicates(["leg_id"])
    writer = (legs.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedupe_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the exactly-once sink over the delivered records and returns the sink table."""
    tag = folder_tag(tables_dir)
    sink = work_dir(spark, "stream_dedupe_sink", STATE_VERSION, tag, "table")
    q = start_dedupe_sink(spark, _table_glob(tables_dir), sink,
                          work_dir(spark, "stream_dedupe_sink", STATE_VERSION, tag, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(FLIGHT_SCHEMA).parquet(sink)


DAILY_DELAYS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (leg_id) *, make_date(Year, Month, DayofMonth) AS flight_date FROM flight_legs
           WHERE received_at < CAST(make_date(Year, Month, DayofMonth) + INTERVAL {LATE_DAYS} DAY AS TIMESTAMP))
SELECT flight_date, Origin, count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(DepDelay) AS mean_dep_delay
FROM d GROUP BY flight_date, Origin
"""

DEDUPE_SINK_SQL = """
SELECT DISTINCT ON (leg_id) leg_id, Origin, Dest, UniqueCarrier, FlightNum, Month, DayofMonth, DepDelay, ArrDelay,
       received_at
FROM flight_legs
"""
