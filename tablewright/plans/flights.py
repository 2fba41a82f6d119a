"""Flight delay jobs over delivered flight records (``flight_legs``).

Profiles, delay features, route and hub summaries, samples, and the ingest of the
analysis table.  Every job takes a ``SparkSession`` and the folder holding the
tables and returns a DataFrame.  Statements named ``*_SQL`` state the same result
in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import (
    columns_of_kind, hhmm_to_hours, map_values, present_value, rate_per_hour,
)
from tablewright.operators import models as M
from tablewright.operators import profile as P
from tablewright.operators.clean import iqr_bounds
from tablewright.operators.sampling import sample_fraction, sample_n
from tablewright.operators.timeline import sum_nearby, sums_ahead, totals_as_of
from tablewright.plans import sql as S
from tablewright.session import fresh_dir, read_table
from tablewright.sources.files import write_csv

# Declared schema of a delivered flight record.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("leg_id", T.LongType()), T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()), T.StructField("DayofMonth", T.IntegerType()),
    T.StructField("DayOfWeek", T.IntegerType()), T.StructField("DepTime", T.IntegerType()),
    T.StructField("CRSDepTime", T.IntegerType()), T.StructField("ArrTime", T.IntegerType()),
    T.StructField("CRSArrTime", T.IntegerType()), T.StructField("UniqueCarrier", T.StringType()),
    T.StructField("FlightNum", T.IntegerType()), T.StructField("TailNum", T.StringType()),
    T.StructField("ActualElapsedTime", T.DoubleType()), T.StructField("CRSElapsedTime", T.DoubleType()),
    T.StructField("AirTime", T.DoubleType()), T.StructField("ArrDelay", T.DoubleType()),
    T.StructField("DepDelay", T.DoubleType()), T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()), T.StructField("Distance", T.DoubleType()),
    T.StructField("TaxiIn", T.DoubleType()), T.StructField("TaxiOut", T.DoubleType()),
    T.StructField("Cancelled", T.IntegerType()), T.StructField("CancellationCode", T.StringType()),
    T.StructField("Diverted", T.IntegerType()), T.StructField("CarrierDelay", T.DoubleType()),
    T.StructField("WeatherDelay", T.DoubleType()), T.StructField("NASDelay", T.DoubleType()),
    T.StructField("SecurityDelay", T.DoubleType()), T.StructField("LateAircraftDelay", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
_FLOATS = {f.name for f in FLIGHT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
_NUMERIC = [f.name for f in FLIGHT_SCHEMA.fields
            if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))]

# Day-of-week codes as printed: 1 = Monday ... 7 = Sunday.
WEEKDAY_NAMES = {1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday",
                 6: "Saturday", 7: "Sunday"}

CATEGORICAL_COLUMNS = ["UniqueCarrier", "Origin", "Dest", "CancellationCode", "DayOfWeek",
                       "Cancelled", "Diverted"]


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_legs")


# --------------------------------------------------------------------------- routes

def worst_routes(spark: SparkSession, tables_dir: str, min_flights: int = 100, k: int = 10) -> DataFrame:
    """The k routes with the highest mean arrival delay among routes with enough flights."""
    df = flights(spark, tables_dir)
    routes = df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(present_value(df, "ArrDelay")).alias("mean_arr_delay"))
    ranked = (routes.where((F.col("flights") >= min_flights) & F.col("mean_arr_delay").isNotNull())
              .orderBy(F.col("mean_arr_delay").desc(), "Origin", "Dest").limit(k))
    # At most k rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.col("mean_arr_delay").desc(), "Origin", "Dest")
    return ranked.select(F.row_number().over(w).alias("rank"), "Origin", "Dest", "flights", "mean_arr_delay")


WORST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, Origin, Dest) AS INTEGER) AS rank,
       Origin, Dest, flights, mean_arr_delay
FROM (SELECT Origin, Dest, count(*) AS flights,
             avg(CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END) AS mean_arr_delay
      FROM flight_legs GROUP BY Origin, Dest)
WHERE flights >= 100 AND mean_arr_delay IS NOT NULL
ORDER BY mean_arr_delay DESC, Origin, Dest LIMIT 10
"""


def route_period_delays(spark: SparkSession, tables_dir: str, months=(1, 7),
                        distance=(300.0, 1500.0)) -> DataFrame:
    """Mean delays and cancellation share per route for chosen months and distances."""
    df = flights(spark, tables_dir)
    chosen = df.where(F.col("Month").isin(list(months)) & F.col("Distance").between(*distance))
    return chosen.groupBy("Month", "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        (F.sum((F.col("Cancelled") == 1).cast("long")) / F.count(F.lit(1))).alias("cancel_share"),
        F.avg(present_value(df, "DepDelay")).alias("mean_dep_delay"),
        F.avg(present_value(df, "ArrDelay")).alias("mean_arr_delay"))


ROUTE_PERIOD_DELAYS_SQL = """
SELECT Month, Origin, Dest, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancel_share,
       avg(CASE WHEN NOT isnan(DepDelay) THEN DepDelay END) AS mean_dep_delay,
       avg(CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END) AS mean_arr_delay
FROM flight_legs
WHERE Month IN (1, 7) AND Distance BETWEEN 300 AND 1500
GROUP BY Month, Origin, Dest
"""


def hub_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of legs, mean departure delay and cancellations per origin airport.

    Re-deliveries are removed first (one row per ``leg_id``); the per-origin
    aggregate combines map-side, so the busiest hub does not load one task.
    """
    df = flights(spark, tables_dir).select("leg_id", "Origin", "DepDelay", "Cancelled")
    legs = df.dropDuplicates(["leg_id"])
    per = legs.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(present_value(df, "DepDelay")).alias("mean_dep_delay"),
        F.sum((F.col("Cancelled") == 1).cast("long")).alias("cancelled"))
    # One row per airport from here on: the global window runs on that small table.
    every = Window.partitionBy(F.lit(1))
    order = Window.orderBy(F.col("legs").desc(), "Origin")
    return per.select(
        "Origin", "legs", (F.col("legs") / F.sum("legs").over(every)).alias("share"),
        "mean_dep_delay", "cancelled", F.row_number().over(order).alias("rank"))


HUB_SKEW_REPORT_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) leg_id, Origin, DepDelay, Cancelled FROM flight_legs),
per AS (SELECT Origin, count(*) AS legs,
               avg(CASE WHEN NOT isnan(DepDelay) THEN DepDelay END) AS mean_dep_delay,
               count(*) FILTER (WHERE Cancelled = 1) AS cancelled
        FROM legs GROUP BY Origin)
SELECT Origin, legs, legs / sum(legs) OVER () AS share, mean_dep_delay, cancelled,
       CAST(row_number() OVER (ORDER BY legs DESC, Origin) AS INTEGER) AS rank
FROM per
"""


def mean_delay_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean arrival delay per (carrier, month); NULL groups are kept."""
    df = flights(spark, tables_dir)
    return P.group_mean(df, ["UniqueCarrier", "Month"], "ArrDelay", "mean_arr_delay")


MEAN_DELAY_BY_CARRIER_MONTH_SQL = """
SELECT UniqueCarrier, Month, count(*) AS "rows",
       avg(CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END) AS mean_arr_delay
FROM flight_legs GROUP BY UniqueCarrier, Month
"""


# ------------------------------------------------------------------------- features

def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal-hour clock times, air speed in mph and weekday names per record."""
    df = flights(spark, tables_dir)
    return df.select(
        "leg_id",
        hhmm_to_hours(F.col("DepTime")).alias("dep_hours"),
        hhmm_to_hours(F.col("ArrTime")).alias("arr_hours"),
        rate_per_hour(F.col("Distance"), F.col("AirTime")).alias("speed_mph"),
        map_values(F.col("DayOfWeek"), WEEKDAY_NAMES).alias("day_name"))


TIME_FEATURES_SQL = """
SELECT leg_id,
       floor(DepTime / 100) + (DepTime % 100) / 60.0 AS dep_hours,
       floor(ArrTime / 100) + (ArrTime % 100) / 60.0 AS arr_hours,
       CASE WHEN AirTime <> 0 THEN Distance / (AirTime / 60.0) END AS speed_mph,
       CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
            WHEN 7 THEN 'Sunday' ELSE CAST(DayOfWeek AS VARCHAR) END AS day_name
FROM flight_legs
"""


def delay_log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative delays clipped to zero, plus ``log(1 + delay)`` of the clipped values."""
    df = flights(spark, tables_dir)
    dep = F.when(F.col("DepDelay") < 0, F.lit(0.0)).otherwise(F.col("DepDelay"))
    arr = F.when(F.col("ArrDelay") < 0, F.lit(0.0)).otherwise(F.col("ArrDelay"))
    return df.select("leg_id", dep.alias("DepDelay"), arr.alias("ArrDelay"),
                     F.log1p(dep).alias("logDepDelay"), F.log1p(arr).alias("logArrDelay"))


DELAY_LOG_FEATURES_SQL = """
SELECT leg_id,
       CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END AS DepDelay,
       CASE WHEN ArrDelay < 0 THEN 0.0 ELSE ArrDelay END AS ArrDelay,
       ln(1 + CASE WHEN DepDelay < 0 THEN 0.0 ELSE DepDelay END) AS logDepDelay,
       ln(1 + CASE WHEN ArrDelay < 0 THEN 0.0 ELSE ArrDelay END) AS logArrDelay
FROM flight_legs
"""


# -------------------------------------------------------------------------- profiles

def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and present values per column; NaN is missing in floats, '' is a value."""
    return P.null_counts(flights(spark, tables_dir))


NULL_COUNTS_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, count(*) FILTER (WHERE NOT {S.present(c, c in _FLOATS)}) AS missing, "
    f"count(*) FILTER (WHERE {S.present(c, c in _FLOATS)}) AS present, "
    f"count(*) FILTER (WHERE NOT {S.present(c, c in _FLOATS)}) > 0 AS any_missing FROM flight_legs"
    for c in FLIGHT_COLUMNS])


def missing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose missing share, rounded half-even to 2 decimals, is above zero."""
    return P.missing_share(flights(spark, tables_dir), 2)


MISSING_SHARE_SQL = "SELECT column_name, share FROM (" + S.union_all([
    f"SELECT {S.lit(c)} AS column_name, "
    f"round_even(100.0 * count(*) FILTER (WHERE NOT {S.present(c, c in _FLOATS)}) / count(*), 0) / 100 AS share "
    f"FROM flight_legs" for c in FLIGHT_COLUMNS]) + ") WHERE share > 0"


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max, missing fraction, distinct count and type."""
    df = flights(spark, tables_dir)
    return P.profile(df, columns_of_kind(df, "numeric"), 100)


COLUMN_PROFILE_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max, "
    f"(count(*) - count(v)) / count(*) AS missing_percent, count(DISTINCT v) AS unique_val, "
    f"CASE WHEN count(DISTINCT v) >= 100 THEN 'Continuous' ELSE 'Categorical' END AS var_type "
    f"FROM (SELECT CAST({S.value(c, c in _FLOATS)} AS DOUBLE) AS v FROM flight_legs)"
    for c in _NUMERIC])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each present value of the categorical columns, as strings."""
    return P.value_counts(flights(spark, tables_dir), CATEGORICAL_COLUMNS)


VALUE_COUNTS_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, CAST({S.ident(c)} AS VARCHAR) AS value, count(*) AS n "
    f"FROM flight_legs WHERE {S.ident(c)} IS NOT NULL GROUP BY 2" for c in CATEGORICAL_COLUMNS])


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct present values per column."""
    return P.distinct_counts(flights(spark, tables_dir))


DISTINCT_COUNTS_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, count(DISTINCT {S.value(c, c in _FLOATS)}) AS \"distinct\" "
    f"FROM flight_legs" for c in FLIGHT_COLUMNS])


def approx_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (relative standard deviation ``rsd``)."""
    out = P.distinct_counts(flights(spark, tables_dir), approx=True, rsd=rsd)
    return out.withColumnRenamed("distinct", "approx_distinct")


def delay_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of departure and arrival delays, empty bins kept."""
    return P.histogram(flights(spark, tables_dir), ["DepDelay", "ArrDelay"], bins)


DELAY_HISTOGRAM_SQL = """
WITH v AS (
  SELECT 'DepDelay' AS column_name, DepDelay AS value FROM flight_legs WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)
  UNION ALL
  SELECT 'ArrDelay', ArrDelay FROM flight_legs WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0 AS w
      FROM v GROUP BY column_name),
b AS (SELECT v.column_name,
             CAST(CASE WHEN r.w = 0 THEN 0 ELSE least(floor((v.value - r.lo) / r.w), 9) END AS INTEGER) AS bin,
             count(*) AS n
      FROM v JOIN r ON v.column_name = r.column_name GROUP BY 1, 2),
g AS (SELECT r.*, CAST(s.range AS INTEGER) AS bin FROM r CROSS JOIN range(10) s)
SELECT g.column_name, g.bin, g.lo + g.bin * g.w AS lo, g.lo + (g.bin + 1) * g.w AS hi,
       coalesce(b.n, 0) AS n
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
"""


def delay_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of arrival delay per carrier."""
    return P.box_stats(flights(spark, tables_dir), "ArrDelay", ["UniqueCarrier"])


DELAY_BOX_STATS_SQL = """
WITH v AS (SELECT UniqueCarrier, ArrDelay AS x FROM flight_legs WHERE ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)),
q AS (SELECT UniqueCarrier, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
             quantile_cont(x, 0.75) AS p75 FROM v GROUP BY UniqueCarrier),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lf, p75 + 1.5 * (p75 - p25) AS uf FROM q)
SELECT f.UniqueCarrier, f.p25, f.p50, f.p75,
       min(x) FILTER (WHERE x >= lf) AS lower_whisker,
       max(x) FILTER (WHERE x <= uf) AS upper_whisker,
       count(*) FILTER (WHERE x < lf OR x > uf) AS outliers
FROM v JOIN f ON v.UniqueCarrier = f.UniqueCarrier
GROUP BY f.UniqueCarrier, f.p25, f.p50, f.p75
"""


def delay_distance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of arrival delay on distance per carrier, with r and the slope's SE."""
    return P.linear_trend(flights(spark, tables_dir), "Distance", "ArrDelay", ["UniqueCarrier"])


DELAY_DISTANCE_TREND_SQL = """
WITH a AS (
  SELECT UniqueCarrier, count(*) AS n, regr_sxx(ArrDelay, Distance) AS sxx, regr_syy(ArrDelay, Distance) AS syy,
         regr_sxy(ArrDelay, Distance) AS sxy, avg(Distance) AS mx, avg(ArrDelay) AS my
  FROM flight_legs
  WHERE Distance IS NOT NULL AND NOT isnan(Distance) AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
  GROUP BY UniqueCarrier)
SELECT UniqueCarrier, n,
       CASE WHEN n >= 3 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 3 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN (sxy / sqrt(sxx * syy)) * (sxy / sqrt(sxx * syy)) END AS r2,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - (sxy / sxx) * sxy, 0) / (n - 2)) / sqrt(sxx) END AS slope_se
FROM a
"""


def delay_pair_density(spark: SparkSession, tables_dir: str, bins: int = 25) -> DataFrame:
    """25 x 25 bin counts of departure against arrival delay, with rows where arrival > departure."""
    return P.pair_density(flights(spark, tables_dir), "DepDelay", "ArrDelay", bins)


DELAY_PAIR_DENSITY_SQL = """
WITH v AS (SELECT DepDelay AS x, ArrDelay AS y FROM flight_legs
           WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM v)
SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) / ((x1 - x0) / 25)), 24) END AS INTEGER) AS bx,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) / ((y1 - y0) / 25)), 24) END AS INTEGER) AS "by",
       count(*) AS n, count(*) FILTER (WHERE y > x) AS above
FROM v CROSS JOIN r GROUP BY 1, 2
"""


def delay_iqr_repaired_means(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Repairs missing and outlying departure delays with the in-fence mean, then reports
    per carrier the rows, the repaired rows and the mean after repair."""
    df = flights(spark, tables_dir)
    _, _, lo, hi, mean = iqr_bounds(df, ["DepDelay"], k)["DepDelay"]
    x = present_value(df, "DepDelay")
    ok = x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi))
    repaired = F.when(ok, x).otherwise(F.lit(mean))
    return df.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((~ok).cast("long")).alias("repaired"),
        F.avg(repaired).alias("mean_dep_delay"))


DELAY_IQR_REPAIRED_MEANS_SQL = """
WITH q AS (SELECT quantile_cont(DepDelay, 0.25) AS p25, quantile_cont(DepDelay, 0.75) AS p75
           FROM flight_legs WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)),
f AS (SELECT p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q),
m AS (SELECT avg(DepDelay) AS m FROM flight_legs CROSS JOIN f
      WHERE NOT isnan(DepDelay) AND DepDelay BETWEEN lo AND hi),
t AS (SELECT UniqueCarrier,
             (DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND DepDelay BETWEEN lo AND hi) AS ok, DepDelay, m
      FROM flight_legs CROSS JOIN f CROSS JOIN m)
SELECT UniqueCarrier, count(*) AS "rows", count(*) FILTER (WHERE NOT ok) AS repaired,
       avg(CASE WHEN ok THEN DepDelay ELSE m END) AS mean_dep_delay
FROM t GROUP BY UniqueCarrier
"""


def delay_approx_quantiles(spark: SparkSession, tables_dir: str,
                           probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of departure delay per origin (rank error about 1/accuracy)."""
    df = flights(spark, tables_dir)
    x = present_value(df, "DepDelay")
    agg = df.where(x.isNotNull()).groupBy("Origin").agg(
        F.percentile_approx(x, list(probs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("Origin", F.explode(pairs).alias("_p")).select(
        "Origin", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"))


def delay_lowess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOWESS of arrival delay on departure delay on a 50-point grid."""
    return P.lowess(flights(spark, tables_dir), "DepDelay", "ArrDelay", 2.0 / 3.0, 3, 50)


# ------------------------------------------------------------------------- samples

def sample_exact_n(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 1) -> DataFrame:
    """Exactly min(n, rows) records drawn without replacement, reproducibly."""
    return sample_n(flights(spark, tables_dir), n, "leg_id", seed, "sample_n")


SAMPLE_EXACT_N_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY leg_id) AS copy_no FROM flight_legs),
k AS (SELECT *, leg_id || CASE WHEN copy_no = 1 THEN '' ELSE '#' || copy_no END AS draw_key FROM n)
SELECT * EXCLUDE (copy_no, draw_key) FROM k
ORDER BY ('0x' || substr(md5('1:sample_n:' || draw_key), 1, 8))::BIGINT, draw_key
LIMIT 10000
"""


def sample_text_records(records: DataFrame, out_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of records held as text (every column a string),
    keyed by ``leg_id`` and the number of its copy, written as CSV with header (overwriting) and read back as text."""
    sample = sample_fraction(records, fraction, "leg_id", seed, "sample")
    write_csv(sample, out_dir)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in records.columns])
    return records.sparkSession.read.schema(schema).csv(out_dir, header=True)


def sample_one_percent(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                       seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the records rendered as text, written as CSV."""
    df = flights(spark, tables_dir)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return sample_text_records(as_text, out_dir or fresh_dir(spark, "flight_sample_one_percent"), fraction, seed)


SAMPLE_ONE_PERCENT_SQL = None  # string rendering of floats and timestamps differs between engines


# ------------------------------------------------------------------------- timeline

def clock_minute(hhmm: Column) -> Column:
    """Minutes since midnight of a clock time written as HHMM; 1440 for 2400, NULL for an impossible time."""
    hour, minute = F.floor(hhmm / 100), hhmm % 100
    possible = (hhmm == 2400) | (hour.between(0, 23) & minute.between(0, 59))
    return F.when(possible, hour * 60 + minute)


def scheduled_minute(year: Column, month: Column, day: Column, hhmm: Column) -> Column:
    """The minute, counted from 1970, of a date and a clock time written as HHMM.

    2400 is midnight at the end of the day.  An impossible date or time gives NULL.
    """
    none = F.lit(0)
    date = F.try_make_timestamp_ntz(year, month, day, none, none, none.cast("decimal(16,6)")).cast("date")
    return F.unix_date(date).cast("long") * 1440 + clock_minute(hhmm)


def departure_congestion(spark: SparkSession, tables_dir: str, reach: int = 15) -> DataFrame:
    """Cancellations and mean departure delay per airport, by how many other legs are scheduled within 15 minutes.

    Copies of a leg count once.  Legs are first added up per airport and minute, so only minutes are compared.
    """
    legs = flights(spark, tables_dir).dropDuplicates(["leg_id"])
    delay = present_value(legs, "DepDelay")
    minutes = legs.select("Origin", scheduled_minute(*map(F.col, ("Year", "Month", "DayofMonth", "CRSDepTime"))).alias("minute"),
                          (F.col("Cancelled") == 1).cast("long").alias("cancelled"), delay.alias("delay")).where("minute is not null")
    per_minute = minutes.groupBy("Origin", "minute").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("cancelled").alias("cancelled"), F.sum("delay").alias("delay"), F.count("delay").alias("delays"))
    busy = sum_nearby(per_minute, "minute", "legs", reach, ["Origin"])
    return busy.groupBy("Origin", (F.col("nearby") - 1).alias("traffic")).agg(
        F.sum("legs").alias("legs"), F.sum("cancelled").alias("cancelled"),
        F.try_divide(F.sum("delay"), F.sum("delays")).alias("mean_dep_delay"))


DEPARTURE_CONGESTION_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) *, try_cast(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day
              FROM flight_legs),
timed AS (SELECT leg_id, Origin, Cancelled, CASE WHEN NOT isnan(DepDelay) THEN DepDelay END AS delay,
                 epoch(day) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS minute
          FROM legs
          WHERE day IS NOT NULL AND (CRSDepTime = 2400 OR CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60)),
busy AS (SELECT *, count(*) OVER (PARTITION BY Origin ORDER BY minute RANGE BETWEEN 15 PRECEDING AND 15 FOLLOWING) - 1
                   AS traffic FROM timed)
SELECT Origin, traffic, count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled, avg(delay) AS mean_dep_delay
FROM busy GROUP BY Origin, traffic
"""


#: Minutes between two scheduled flights that make a connection, and the least real ones that passengers need.
CONNECTION_MINUTES, CHANGE_MINUTES = (30, 180), 30


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per airport of change and carrier, and how many were missed or can't be judged.

    A connection is a flight and one that leaves its destination 30 to 180 minutes after its scheduled arrival, with the
    same carrier and not back to where it came from.  It is missed if a flight was cancelled, the first was diverted, or less
    than 30 minutes were left.  Connections are counted, never listed: all onward flights, less those that go back.
    """
    legs = flights(spark, tables_dir).dropDuplicates(["leg_id"])
    leaves = scheduled_minute(*map(F.col, ("Year", "Month", "DayofMonth", "CRSDepTime")))
    cancelled, lost = F.col("Cancelled") == 1, (F.col("Cancelled") == 1) | (F.col("Diverted") == 1)
    timed = legs.withColumn("leaves", leaves).where("leaves is not null").withColumn(
        # The first moment after departure at which the clock shows the scheduled arrival.
        "arrives", F.col("leaves") + 1 + F.pmod(clock_minute(F.col("CRSArrTime")) - F.col("leaves") - 1, F.lit(1440)))
    onward = timed.select("UniqueCarrier", F.col("Origin").alias("airport"), F.col("Dest").alias("other"), F.col("leaves").alias("at"),
                          F.when(~cancelled, F.col("leaves") + present_value(legs, "DepDelay")).alias("place"), F.lit(1).alias("legs"), cancelled.cast("long").alias("cancelled"))
    onward = onward.withColumn("timed", F.col("place").isNotNull().cast("long"))
    arriving = timed.where("arrives is not null").select(
        "UniqueCarrier", F.col("Dest").alias("airport"), F.col("Origin").alias("other"), F.col("arrives").alias("at"),
        F.when(~lost, F.col("arrives") + present_value(legs, "ArrDelay") + CHANGE_MINUTES).alias("place"), lost.alias("lost"))
    found = sums_ahead(onward, arriving, ["UniqueCarrier", "airport"], *CONNECTION_MINUTES, ["legs", "cancelled", "timed"], "timed", unlike="other")
    known = F.col("place").isNotNull()
    missed = F.when(F.col("lost"), F.col("legs")).otherwise(F.col("cancelled") + F.when(known, F.col("below_timed")).otherwise(0))
    unknown = F.when(F.col("lost"), 0).otherwise(F.col("legs") - F.col("cancelled") - F.when(known, F.col("timed")).otherwise(0))
    return found.groupBy("airport", "UniqueCarrier").agg(*[F.sum(n).alias(name) for name, n in (
        ("connections", F.col("legs")), ("missed", missed), ("unknown", unknown))]).where("connections > 0")


MISSED_CONNECTIONS_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) *, try_cast(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day
              FROM flight_legs),
timed AS (SELECT *, epoch(day) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
                 CASE WHEN CRSArrTime = 2400 OR CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60
                      THEN CRSArrTime // 100 * 60 + CRSArrTime % 100 END AS clock,
                 CASE WHEN NOT isnan(DepDelay) THEN DepDelay END AS late_out, CASE WHEN NOT isnan(ArrDelay) THEN ArrDelay END AS late_in
          FROM legs
          WHERE day IS NOT NULL AND (CRSDepTime = 2400 OR CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60)),
arriving AS (SELECT *, leaves + 1 + ((clock - leaves - 1) % 1440 + 1440) % 1440 AS arrives FROM timed),
pairs AS (SELECT a.Dest AS airport, a.UniqueCarrier, a.Cancelled = 1 OR b.Cancelled = 1 OR a.Diverted = 1
                 OR b.leaves + b.late_out - a.arrives - a.late_in < 30 AS missed
          FROM arriving a JOIN timed b ON a.UniqueCarrier = b.UniqueCarrier AND a.Dest = b.Origin AND b.Dest <> a.Origin
                                      AND b.leaves BETWEEN a.arrives + 30 AND a.arrives + 180)
SELECT airport, UniqueCarrier, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed IS NULL) AS unknown
FROM pairs GROUP BY ALL
"""


def arrival_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how well arrival delays are predicted from what is known at take-off.

    Each month's linear model learns from legs of earlier months whose records had arrived before the month began; the
    baseline predicts the departure delay.  A leg joins the training rows of some month and stays in those of all later
    ones, so the sums that least squares needs are gathered in one pass over the legs and added up month by month.
    """
    legs = flights(spark, tables_dir).dropDuplicates(["leg_id"]).where("Month between 1 and 12")
    number = F.col("Year") * 12 + F.col("Month") - 1
    # A record that arrives within a month is of use from the next month on.
    heard = F.year("received_at") * 12 + F.month("received_at")
    inputs = {"late_out": present_value(legs, "DepDelay"), "taxi": present_value(legs, "TaxiOut"),
              "miles": F.coalesce(present_value(legs, "Distance"), F.lit(0.0)), "no_miles": present_value(legs, "Distance").isNull().cast("double"),
              "hour": hhmm_to_hours(F.col("CRSDepTime")).cast("double")}
    rows = legs.select("Year", "Month", number.alias("period"), F.greatest(number + 1, heard).alias("usable"),
                       present_value(legs, "ArrDelay").alias("late_in"), *[x.alias(name) for name, x in inputs.items()]).where(
        "late_in is not null and late_out is not null and taxi is not null")
    models = M.fits_so_far(rows, list(inputs), "late_in", "usable", [r[0] for r in rows.select("period").distinct().collect()])
    known = spark.createDataFrame(models, "period int, train_legs long, weights array<double>")
    # One row per month.
    scored = rows.join(F.broadcast(known), "period")
    terms = [F.lit(1.0), *map(F.col, inputs)]
    guess = sum((F.col("weights")[k] * x for k, x in enumerate(terms)), F.lit(0.0))
    return scored.groupBy("Year", "Month").agg(
        F.first("train_legs").alias("train_legs"), F.count(F.lit(1)).alias("test_legs"),
        F.avg(F.abs(F.col("late_in") - F.col("late_out"))).alias("baseline_mae"), F.avg(F.abs(F.col("late_in") - guess)).alias("mae"))


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight month's figures as they stood on the first day of every later month, and whether they were final.

    Copies of a leg count once.  Legs are first added up per flight month and month of arrival, so no leg meets the
    calendar.
    """
    rows = flights(spark, tables_dir)
    legs = rows.dropDuplicates(["leg_id"])
    delay = present_value(legs, "ArrDelay")
    none = F.lit(0)
    flown = F.try_make_timestamp_ntz("Year", "Month", F.lit(1), none, none, none.cast("decimal(16,6)")).cast("date")
    due, arrived = F.add_months(flown, 1), F.add_months(F.trunc("received_at", "month"), 1)
    monthly = legs.where(flown.isNotNull()).groupBy("Year", "Month", F.greatest(due, arrived).alias("as_of")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum((F.col("Cancelled") == 1).cast("long")).alias("cancelled"),
        F.sum(F.coalesce(delay, F.lit(0.0))).alias("delay"), F.count(delay).alias("delays")).persist()
    last = rows.agg(F.max(arrived)).first()[0]
    months = monthly.select("Year", "Month", due.alias("due")).distinct().where(F.col("due") <= F.lit(last))
    calendar = months.select("Year", "Month", F.explode(F.sequence("due", F.lit(last), F.expr("interval 1 month"))).alias("as_of"))
    found = totals_as_of(monthly.where(F.col("as_of") <= F.lit(last)), calendar, ["Year", "Month"], "as_of", ["legs", "cancelled", "delay", "delays"])
    return found.select("Year", "Month", "as_of", "legs", "cancelled", F.try_divide("delay", "delays").alias("mean_arr_delay"),
                        (F.col("legs") == F.col("total_legs")).alias("is_final"))


MONTH_RESTATEMENTS_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) *, make_date(Year, Month, 1) AS flown FROM flight_legs),
months AS (SELECT DISTINCT Year, Month, flown FROM legs),
last AS (SELECT date_trunc('month', max(received_at)) + INTERVAL 1 MONTH AS d FROM flight_legs),
calendar AS (SELECT Year, Month, CAST(unnest(generate_series(flown + INTERVAL 1 MONTH, d, INTERVAL 1 MONTH)) AS DATE) AS as_of
             FROM months, last)
SELECT c.Year, c.Month, as_of, count(*) FILTER (WHERE received_at < as_of) AS legs,
       count(*) FILTER (WHERE received_at < as_of AND Cancelled = 1) AS cancelled,
       avg(ArrDelay) FILTER (WHERE received_at < as_of AND NOT isnan(ArrDelay)) AS mean_arr_delay,
       count(*) FILTER (WHERE received_at >= as_of) = 0 AS is_final
FROM calendar c JOIN legs l ON c.Year = l.Year AND c.Month = l.Month
GROUP BY c.Year, c.Month, as_of
"""


# -------------------------------------------------------------------------- ingest

def records_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads records with the declared schema, keeps one row per leg, adds ``flight_date``,
    turns an empty ``CancellationCode`` into NULL and writes the table partitioned by
    month, overwriting, so a rerun after a stop replaces any partial output."""
    import os
    raw = spark.read.schema(FLIGHT_SCHEMA).parquet(os.path.join(tables_dir, "flight_legs.parquet"))
    # Copies of a leg carry identical values, so any copy serves.
    legs = raw.dropDuplicates(["leg_id"])
    shaped = legs.select(
        "leg_id", F.make_date("Year", "Month", "DayofMonth").alias("flight_date"),
        *[F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          if c == "CancellationCode" else F.col(c) for c in FLIGHT_COLUMNS if c != "leg_id"])
    target = out_dir or fresh_dir(spark, "flight_records")
    shaped.write.mode("overwrite").partitionBy("Month").parquet(target)
    back = spark.read.parquet(target)
    return back.select("leg_id", "flight_date", *[c for c in FLIGHT_COLUMNS if c != "leg_id"])


RECORDS_INGEST_SQL = """
SELECT DISTINCT ON (leg_id) leg_id, make_date(Year, Month, DayofMonth) AS flight_date, Year, Month,
       DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum,
       ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn,
       TaxiOut, Cancelled, CASE WHEN CancellationCode = '' THEN NULL ELSE CancellationCode END AS CancellationCode,
       Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, received_at
FROM flight_legs
"""


# ----------------------------------------------------------------------- exploration

def delay_exploration(spark: SparkSession, tables_dir: str, months=(1, 7),
                      distance=(300.0, 1500.0)) -> DataFrame:
    """A long report of the delay exploration for two periods and chosen routes.

    For each chosen month: row count, missing shares above zero, the profile of the
    two delays (mean, std, quartiles), weekday value counts, departure-delay
    histogram bins, median arrival delay per carrier (box statistics), the
    delay-distance trend, the share of rows with arrival delay above departure
    delay, mean speed and decimal departure hour, flights and mean delay of the
    chosen routes (distance within the bounds), and a 10-point LOWESS of arrival on
    departure delay.  Rows are ``(period, section, item, value)``.
    """
    df = flights(spark, tables_dir)
    parts = []

    def rows(frame: DataFrame, period: int, section: str, item, value) -> None:
        parts.append(frame.select(F.lit(int(period)).alias("period"), F.lit(section).alias("section"),
                                  item.cast("string").alias("item"), value.cast("double").alias("value")))

    for m in months:
        sub = df.where(F.col("Month") == m)
        rows(P.shape(sub), m, "shape", F.lit("rows"), F.col("rows"))
        rows(P.missing_share(sub, 2), m, "missing_share", F.col("column_name"), F.col("share"))
        prof = P.profile(sub, ["DepDelay", "ArrDelay"])
        for stat in ("mean", "std", "p25", "p50", "p75"):
            rows(prof, m, f"profile_{stat}", F.col("column_name"), F.col(stat))
        vc = P.value_counts(sub, ["DayOfWeek"])
        rows(vc, m, "weekday_count", map_values(F.col("value").cast("int"), WEEKDAY_NAMES), F.col("n"))
        rows(P.histogram(sub, ["DepDelay"], 10), m, "dep_delay_histogram", F.col("bin"), F.col("n"))
        rows(P.box_stats(sub, "ArrDelay", ["UniqueCarrier"]), m, "arr_delay_median", F.col("UniqueCarrier"),
             F.col("p50"))
        rows(P.linear_trend(sub, "Distance", "ArrDelay"), m, "trend", F.lit("slope"), F.col("slope"))
        feats = sub.select(rate_per_hour(F.col("Distance"), F.col("AirTime")).alias("speed"),
                           hhmm_to_hours(F.col("DepTime")).alias("dep_hours"),
                           (F.col("ArrDelay") > F.col("DepDelay")).cast("double").alias("later"))
        rows(feats.agg(F.avg("speed").alias("v")), m, "speed", F.lit("mean_mph"), F.col("v"))
        rows(feats.agg(F.avg("dep_hours").alias("v")), m, "clock", F.lit("mean_dep_hours"), F.col("v"))
        rows(feats.agg(F.avg("later").alias("v")), m, "pair", F.lit("share_arr_above_dep"), F.col("v"))
        routes = sub.where(F.col("Distance").between(*distance)).groupBy("Origin", "Dest").agg(
            F.count(F.lit(1)).alias("flights"), F.avg(present_value(sub, "ArrDelay")).alias("mean_arr_delay"))
        route = F.concat_ws("-", "Origin", "Dest")
        rows(routes, m, "route_flights", route, F.col("flights"))
        rows(routes, m, "route_mean_arr_delay", route, F.col("mean_arr_delay"))
        smooth = P.lowess(sub, "DepDelay", "ArrDelay", 2.0 / 3.0, 3, 10)
        rows(smooth, m, "lowess", F.col("x"), F.col("y_smooth"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
