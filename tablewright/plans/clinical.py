"""Clinical exam jobs over ``heart_exams``: role-driven cleaning, profiling, imputation
from smoking-rate tables, splits and classifiers for the disease label ``target``.

Columns have roles: binary flags (valid {0, 1}), categories with a valid set, and
continuous measurements.  Missing means NULL, or NaN in float columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import mean, variance

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import bin_values, present_value
from tablewright.operators import clean as C
from tablewright.operators import models as M
from tablewright.operators import profile as P
from tablewright.operators.extract import chart_series
from tablewright.operators.sampling import drop_last, exact_split, fold_column, random_split, stratified_split
from tablewright.plans import sql as S
from tablewright.session import read_table, reliable_checkpoint, work_dir
from tablewright.sources.files import write_csv

# Column roles of the exam export.
FLAGS = ["sex", "painloc", "painexer", "relrest", "smoke", "fbs", "dm", "famhist", "dig", "prop",
         "nitr", "pro", "diuretic", "exang", "xhypo", "htn", "target"]
CATEGORIES = {"cp": [1, 2, 3, 4], "restecg": [0, 1, 2], "proto": list(range(1, 13)),
              "slope": [1, 2, 3], "ca": [0, 1, 2, 3], "thal": [3, 6, 7], "thalsev": [0, 1, 2, 3]}
DOMAINS = {**{f: [0, 1] for f in FLAGS}, **CATEGORIES}
STAT_COLUMNS = ["trestbps", "chol", "thaldur", "thalach", "oldpeak", "met", "thalrest"]

# Daily smoking rate by inclusive age band (lo, hi, rate); the top band is open.
AGE_SMOKING_RATES = [(15, 17, 0.016), (18, 24, 0.073), (25, 34, 0.109), (35, 44, 0.109),
                     (45, 54, 0.138), (55, 64, 0.149), (65, 74, 0.087), (75, None, 0.029)]
# Daily smoking rate by inclusive age band and sex (0 = female, 1 = male).
AGE_SEX_SMOKING_RATES = {0: [(18, 24, 0.053), (25, 44, 0.126), (45, 64, 0.149), (65, None, 0.083)],
                         1: [(18, 24, 0.069), (25, 44, 0.163), (45, 64, 0.193), (65, None, 0.108)]}
# Left-closed age-group edges used for rate lookup.
AGE_EDGES = [0, 17, 24, 34, 44, 54, 64, 74, 120]

TRAINING_COLUMNS = ["record_no", "age", "sex", "painloc", "painexer", "cp", "trestbps", "fbs", "prop",
                    "nitr", "pro", "diuretic", "thaldur", "thalach", "exang", "oldpeak", "slope", "target"]

SEED = 42


def exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heart_exams")


def _doubles(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def _u_sql(purpose: str, key: str = "record_no", seed: int = SEED) -> str:
    return (f"(('0x' || substr(md5('{seed}:{purpose}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT "
            f"/ 4294967296.0)")


def _band_sql(value: str, bands) -> str:
    parts = []
    for lo, hi, rate in bands:
        cond = f"{value} >= {lo}" + (f" AND {value} <= {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN {rate}")
    return "CASE " + " ".join(parts) + " END"


# ------------------------------------------------------------------- column reports

def drop_sparse_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Missing share of every column and whether it is dropped (share above 0.95)."""
    _, report = C.drop_sparse_columns(exams(spark, tables_dir), threshold)
    return report


_HEART_COLUMNS = ["record_no", "age", *FLAGS[:-1], "cp", "trestbps", "chol", "cigs", "years", "restecg",
                  "ekgmo", "ekgday", "ekgyr", "proto", "thaldur", "thaltime", "met", "thalach", "thalrest",
                  "tpeakbps", "tpeakbpd", "trestbpd", "oldpeak", "slope", "rldv5", "rldv5e", "ca", "thal",
                  "thalsev", "cmo", "cday", "cyr", "restckm", "exerckm", "target"]
_HEART_DOUBLES = {"trestbps", "chol", "cigs", "years", "ekgmo", "ekgday", "ekgyr", "thaldur", "thaltime",
                  "met", "thalach", "thalrest", "tpeakbps", "tpeakbpd", "trestbpd", "oldpeak", "rldv5",
                  "rldv5e", "cmo", "cday", "cyr", "restckm", "exerckm"}

DROP_SPARSE_COLUMNS_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, count(*) FILTER (WHERE NOT {S.present(c, c in _HEART_DOUBLES)}) / count(*) "
    f"AS missing_share, count(*) FILTER (WHERE NOT {S.present(c, c in _HEART_DOUBLES)}) / count(*) > 0.95 AS dropped "
    f"FROM heart_exams" for c in _HEART_COLUMNS])


def modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent valid value, most frequent value of any kind, invalid and missing
    counts per flag and category column."""
    df = exams(spark, tables_dir)
    cols = list(DOMAINS)
    long = P.to_long(df, cols, cast="int")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    allowed = spark.createDataFrame([(c, int(v)) for c, vs in DOMAINS.items() for v in vs],
                                    "column_name string, value int").withColumn("valid", F.lit(True))
    tagged = counts.join(F.broadcast(allowed), ["column_name", "value"], "left")
    best = F.struct((-F.col("n")).alias("neg_n"), F.col("value"))
    per = tagged.groupBy("column_name").agg(
        F.min_by(F.when(F.col("valid"), F.col("value")), F.when(F.col("valid"), best)).alias("mode_valid"),
        F.min_by("value", best).alias("mode_all"),
        F.sum(F.when(F.col("valid").isNull(), F.col("n")).otherwise(0)).alias("invalid"))
    miss = P.null_counts(df, cols).select("column_name", "missing")
    return miss.join(per, "column_name", "left").select(
        "column_name", "mode_valid", "mode_all",
        F.coalesce(F.col("invalid"), F.lit(0)).cast("long").alias("invalid"), "missing")


def _mode_sql(c: str, valid=None) -> str:
    cond = f"{S.ident(c)} IN ({', '.join(map(str, valid))})" if valid else f"{S.ident(c)} IS NOT NULL"
    return (f"(SELECT {S.ident(c)} FROM heart_exams WHERE {cond} GROUP BY {S.ident(c)} "
            f"ORDER BY count(*) DESC, {S.ident(c)} LIMIT 1)")


MODES_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, CAST({_mode_sql(c, vs)} AS INTEGER) AS mode_valid, "
    f"CAST({_mode_sql(c)} AS INTEGER) AS mode_all, "
    f"count(*) FILTER (WHERE {S.ident(c)} IS NOT NULL AND {S.ident(c)} NOT IN ({', '.join(map(str, vs))})) AS invalid, "
    f"count(*) FILTER (WHERE {S.ident(c)} IS NULL) AS missing FROM heart_exams"
    for c, vs in DOMAINS.items()])


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample std, median and bias-corrected skewness of continuous measurements."""
    return P.column_stats(exams(spark, tables_dir), STAT_COLUMNS)


COLUMN_STATS_SQL = S.union_all([
    f"SELECT {S.lit(c)} AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, "
    f"quantile_cont(v, 0.5) AS median, CASE WHEN count(v) >= 3 AND stddev_samp(v) > 0 THEN skewness(v) END AS skew "
    f"FROM (SELECT {S.value(c, True)} AS v FROM heart_exams)" for c in STAT_COLUMNS])


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column, over all rows and over target = 1."""
    df = exams(spark, tables_dir)
    cols = [c for c in df.columns if c != "record_no"]
    both = df.withColumn("subset", F.lit("all")).unionByName(
        df.where(F.col("target") == 1).withColumn("subset", F.lit("target1")))
    return P.describe(both, cols, keep=["subset"])


DESCRIBE_SQL = S.union_all([
    f"SELECT '{subset}' AS subset, {S.lit(c)} AS column_name, count(v) AS count, avg(v) AS mean, "
    f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CAST({S.value(c, c in _HEART_DOUBLES)} AS DOUBLE) AS v FROM heart_exams {where})"
    for subset, where in (("all", ""), ("target1", "WHERE target = 1")) for c in _HEART_COLUMNS
    if c != "record_no"])


def qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal QQ points of maximum heart rate with the least-squares line and r."""
    return P.qq_points(exams(spark, tables_dir), "thalach")


def _acklam_sql(p: str) -> str:
    from tablewright.functions import columns as fc

    def horner(coefs, x):
        acc = f"({coefs[0]!r})"
        for c in coefs[1:]:
            acc = f"({acc} * {x} + ({c!r}))"
        return acc
    ql = f"sqrt(-2 * ln({p}))"
    qh = f"sqrt(-2 * ln(1 - {p}))"
    qc = f"({p} - 0.5)"
    r = f"({qc} * {qc})"
    low = f"{horner(fc._ACKLAM_C, ql)} / ({horner(fc._ACKLAM_D, ql)} * {ql} + 1)"
    high = f"-{horner(fc._ACKLAM_C, qh)} / ({horner(fc._ACKLAM_D, qh)} * {qh} + 1)"
    central = f"{horner(fc._ACKLAM_A, r)} * {qc} / ({horner(fc._ACKLAM_B, r)} * {r} + 1)"
    return (f"CASE WHEN {p} < {fc._ACKLAM_LOW} THEN {low} WHEN {p} > {1 - fc._ACKLAM_LOW} THEN {high} "
            f"ELSE {central} END")


QQ_POINTS_SQL = f"""
WITH v AS (SELECT thalach AS ordered, row_number() OVER (ORDER BY thalach) AS i
           FROM heart_exams WHERE thalach IS NOT NULL AND NOT isnan(thalach)),
n AS (SELECT count(*) AS n FROM v),
m AS (SELECT i, ordered, CASE WHEN i = n THEN pow(0.5, 1.0 / n) WHEN i = 1 THEN 1 - pow(0.5, 1.0 / n)
                              ELSE (i - 0.3175) / (n + 0.365) END AS pos FROM v, n),
t AS (SELECT i, ordered, {_acklam_sql('pos')} AS theoretical FROM m),
l AS (SELECT regr_slope(ordered, theoretical) AS slope, regr_intercept(ordered, theoretical) AS intercept,
             corr(ordered, theoretical) AS r FROM t)
SELECT CAST(i AS BIGINT) AS i, theoretical, ordered, slope, intercept, r FROM t, l
"""


# --------------------------------------------------------------- record-level jobs

def random_flag(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded fair coin per record in a new column; existing columns are untouched."""
    df = exams(spark, tables_dir)
    return C.random_flag(df, "coin", F.col("record_no"), 0.5, seed, "coin").select("record_no", "smoke", "coin")


RANDOM_FLAG_SQL = f"""
SELECT record_no, smoke, CAST(CASE WHEN {_u_sql('coin')} < 0.5 THEN 1 ELSE 0 END AS INTEGER) AS coin
FROM heart_exams
"""


def bernoulli_smoking(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Missing smoking status drawn per record at its age band's smoking rate."""
    df = exams(spark, tables_dir)
    rate = C.band_rate(F.col("age"), AGE_SMOKING_RATES)
    out = C.impute_bernoulli(df, "smoke", rate, F.col("record_no"), seed, "smoke_filled", "smoke")
    return out.select("record_no", "age", "smoke", "smoke_filled")


BERNOULLI_SMOKING_SQL = f"""
SELECT record_no, age, smoke,
       CAST(CASE WHEN smoke IS NOT NULL THEN smoke
                 WHEN {_band_sql('age', AGE_SMOKING_RATES)} IS NULL THEN NULL
                 WHEN {_u_sql('smoke')} < {_band_sql('age', AGE_SMOKING_RATES)} THEN 1 ELSE 0 END AS INTEGER)
         AS smoke_filled
FROM heart_exams
"""


def any_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing smoking flag filled from cigarettes per day and years smoked."""
    df = exams(spark, tables_dir)

    def flag(c: str):
        v = present_value(df, c)
        return F.when(v > 0, 1).when(v == 0, 0)

    out = C.impute_any(df, "smoke", [flag("cigs"), flag("years")], "smoke_any")
    return out.select("record_no", "smoke", F.col("smoke_any").cast("int").alias("smoke_any"))


ANY_HISTORY_SQL = """
SELECT record_no, smoke,
       CAST(coalesce(smoke, greatest(CASE WHEN cigs > 0 THEN 1 WHEN cigs = 0 THEN 0 END,
                                     CASE WHEN years > 0 THEN 1 WHEN years = 0 THEN 0 END)) AS INTEGER) AS smoke_any
FROM heart_exams
"""


def range_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range ST depression and resting pressure repaired with means, both variants."""
    df = exams(spark, tables_dir)
    out = C.repair_range(df, "oldpeak", 0.0, 4.0, basis="all", out="oldpeak_all")
    out = C.repair_range(out, "oldpeak", 0.0, 4.0, basis="inside", out="oldpeak_inside", fit_on=df)
    out = C.repair_range(out, "trestbps", 100.0, None, basis="inside", out="trestbps_inside", fit_on=df)
    return out.select("record_no", "oldpeak_all", "oldpeak_inside", "trestbps_inside")


RANGE_REPAIR_SQL = """
WITH s AS (SELECT avg(CASE WHEN NOT isnan(oldpeak) THEN oldpeak END) AS all_mean,
                  avg(CASE WHEN oldpeak BETWEEN 0 AND 4 THEN oldpeak END) AS in_mean,
                  avg(CASE WHEN trestbps >= 100 AND NOT isnan(trestbps) THEN trestbps END) AS bp_mean
           FROM heart_exams)
SELECT record_no,
       CASE WHEN NOT isnan(oldpeak) AND oldpeak BETWEEN 0 AND 4 THEN oldpeak ELSE all_mean END AS oldpeak_all,
       CASE WHEN NOT isnan(oldpeak) AND oldpeak BETWEEN 0 AND 4 THEN oldpeak ELSE in_mean END AS oldpeak_inside,
       CASE WHEN NOT isnan(trestbps) AND trestbps >= 100 THEN trestbps ELSE bp_mean END AS trestbps_inside
FROM heart_exams, s
"""


def age_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-group index from left-closed edges; outside the edges or missing gives NULL."""
    df = exams(spark, tables_dir)
    return df.select("record_no", "age", bin_values(F.col("age"), AGE_EDGES).cast("int").alias("age_bin"))


AGE_BINS_SQL = "SELECT record_no, age, CAST(CASE " + " ".join(
    f"WHEN age >= {AGE_EDGES[k]} AND age < {AGE_EDGES[k + 1]} THEN {k}" for k in range(len(AGE_EDGES) - 1)
) + " END AS INTEGER) AS age_bin FROM heart_exams"


def drop_trailing_records(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every record except the last ``n`` of the export (highest ``record_no``)."""
    return drop_last(exams(spark, tables_dir), n, "record_no")


DROP_TRAILING_RECORDS_SQL = """
SELECT * FROM heart_exams WHERE record_no NOT IN (SELECT record_no FROM heart_exams ORDER BY record_no DESC LIMIT 2)
"""


def stratified_split_job(spark: SparkSession, tables_dir: str, test_fraction: float = 0.1,
                         seed: int = SEED) -> DataFrame:
    """Train/test split of labeled records with exact, proportional class quotas."""
    df = exams(spark, tables_dir).where(F.col("target").isNotNull()).select("record_no", "target")
    return stratified_split(df, "target", test_fraction, F.col("record_no"), seed, "stratified")


STRATIFIED_SPLIT_JOB_SQL = f"""
WITH d AS (SELECT record_no, target, {_u_sql('stratified')} AS u FROM heart_exams WHERE target IS NOT NULL),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.1 - 1e-9) AS BIGINT) AS t FROM d),
c AS (SELECT target, count(*) AS nc FROM d GROUP BY target),
r AS (SELECT c.target, t * nc / n AS raw, floor(t * nc / n) AS base FROM c, n),
o AS (SELECT *, row_number() OVER (ORDER BY raw - base DESC, target) AS ord FROM r),
qq AS (SELECT target, base + CASE WHEN ord <= (SELECT t FROM n) - (SELECT sum(base) FROM r) THEN 1 ELSE 0 END AS quota
       FROM o),
k AS (SELECT d.*, row_number() OVER (PARTITION BY target ORDER BY u, record_no) AS rk FROM d)
SELECT record_no, k.target, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM k JOIN qq ON k.target = qq.target
"""


def log_if_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_<c>`` for each double column whose values are all present and above 0."""
    df = exams(spark, tables_dir)
    return P.log_if_positive(df, _doubles(df), ["record_no"])


# ------------------------------------------------------------------- double entries

def double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams entered again under a new record number, with the number of the first entry."""
    return C.repeated_records(exams(spark, tables_dir), "record_no")


_EXAM_SQL_COLS = ", ".join(S.ident(c) for c in _HEART_COLUMNS if c != "record_no")

DOUBLE_ENTRIES_SQL = f"""
WITH k AS (SELECT record_no, min(record_no) OVER (PARTITION BY {_EXAM_SQL_COLS}) AS first_record_no,
                  CAST(row_number() OVER (PARTITION BY {_EXAM_SQL_COLS} ORDER BY record_no) AS INTEGER) AS entry
           FROM heart_exams WHERE coalesce({_EXAM_SQL_COLS}) IS NOT NULL)
SELECT * FROM k WHERE entry > 1
"""


# ------------------------------------------------------------------- clean + profile

def clean_exams(df: DataFrame, threshold: float = 0.95, k: float = 1.5) -> DataFrame:
    """Role-driven repair: drop sparse columns, repair flags and categories to the mode of
    their valid values, and continuous values outside the IQR fences to the in-fence mean."""
    reduced, _ = C.drop_sparse_columns(df, threshold)
    domains = {c: v for c, v in DOMAINS.items() if c in reduced.columns}
    repaired = C.repair_domain(reduced, domains, mode_of="valid")
    continuous = [c for c in reduced.columns if c == "age" or (c in _doubles(reduced))]
    return C.repair_iqr(repaired, continuous, k)


def clean_and_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans every record by column role and publishes the table with its summaries.

    Writes the cleaned table as CSV and, beside it, the summary, 10-bin histograms,
    box statistics, log columns of all-positive measurements and QQ points of the
    continuous columns.  Returns the cleaned table.
    """
    df = exams(spark, tables_dir)
    cleaned = clean_exams(df).persist()
    base = out_dir or work_dir(spark, "clinical_clean_and_profile")
    write_csv(cleaned, f"{base}/cleaned")
    continuous = [c for c in cleaned.columns if c == "age" or c in _doubles(cleaned)]
    numeric = [c for c in cleaned.columns if c != "record_no"]
    # One table of counts per (column, value) feeds every summary below.
    counts = P.value_count_table(P.to_long(cleaned, numeric), ["column_name"]).persist()
    summary = P.describe_counts(counts, ["column_name"]).persist()
    summary.write.mode("overwrite").parquet(f"{base}/summary")
    cont = counts.where(F.col("column_name").isin(continuous))
    P.histogram_counts(cont, 10).write.mode("overwrite").parquet(f"{base}/histograms")
    quart = summary.where(F.col("column_name").isin(continuous))
    P.box_stats_counts(cont, ["column_name"], 1.5, quart).write.mode("overwrite").parquet(f"{base}/box_stats")
    P.log_if_positive(cleaned, continuous, ["record_no"]).write.mode("overwrite").parquet(f"{base}/log_columns")
    P.qq_points_counts(cont).write.mode("overwrite").parquet(f"{base}/qq_points")
    counts.unpersist()
    summary.unpersist()
    cleaned.unpersist()
    return cleaned


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of every continuous column of the cleaned exams."""
    cleaned = clean_exams(exams(spark, tables_dir))
    continuous = ["age", *_doubles(cleaned)]
    counts = P.value_count_table(P.to_long(cleaned, [c for i, c in enumerate(continuous) if c not in continuous[:i]]), ["column_name"]).persist()
    sizes = counts.where("value is not null").groupBy("column_name").agg(F.sum("c").alias("n"))
    stats = sizes.join(P.box_stats_counts(counts, ["column_name"]), "column_name")
    return P.for_every_column(stats, sorted(set(continuous)), ["n", "outliers"])


_CONTINUOUS_SQL_COLS = ["age"] + [c for c in _HEART_COLUMNS if c in _HEART_DOUBLES and c not in ("restckm", "exerckm")]


def _clean_sql() -> str:
    stats = []
    for c in _CONTINUOUS_SQL_COLS:
        v = S.value(c, c in _HEART_DOUBLES)
        stats.append(f"quantile_cont({v}, 0.25) AS \"q1_{c}\", quantile_cont({v}, 0.75) AS \"q3_{c}\"")
    fences = []
    for c in _CONTINUOUS_SQL_COLS:
        fences.append(f"\"q1_{c}\" - 1.5 * (\"q3_{c}\" - \"q1_{c}\") AS \"lo_{c}\", "
                      f"\"q3_{c}\" + 1.5 * (\"q3_{c}\" - \"q1_{c}\") AS \"hi_{c}\"")
    means = []
    for c in _CONTINUOUS_SQL_COLS:
        v = S.value(c, c in _HEART_DOUBLES)
        means.append(f"avg(CASE WHEN {v} BETWEEN \"lo_{c}\" AND \"hi_{c}\" THEN {v} END) AS \"m_{c}\"")
    sel = []
    for c in _HEART_COLUMNS:
        if c in ("restckm", "exerckm"):
            continue
        if c == "record_no":
            sel.append("record_no")
        elif c in DOMAINS:
            vs = ", ".join(map(str, DOMAINS[c]))
            sel.append(f"CAST(CASE WHEN {S.ident(c)} IN ({vs}) THEN {S.ident(c)} ELSE {_mode_sql(c, DOMAINS[c])} END "
                       f"AS INTEGER) AS {S.ident(c)}")
        else:
            v = S.value(c, c in _HEART_DOUBLES)
            sel.append(f"CAST(CASE WHEN {v} BETWEEN \"lo_{c}\" AND \"hi_{c}\" THEN {v} ELSE \"m_{c}\" END AS DOUBLE) "
                       f"AS {S.ident(c)}")
    return (f"WITH q AS (SELECT {', '.join(stats)} FROM heart_exams),\n"
            f"f AS (SELECT {', '.join(fences)} FROM q),\n"
            f"m AS (SELECT f.*, {', '.join(means)} FROM heart_exams, f GROUP BY ALL)\n"
            f"SELECT {', '.join(sel)} FROM heart_exams, m")


CLEAN_AND_PROFILE_SQL = _clean_sql()

BOX_STATS_SQL = f"""
WITH cleaned AS ({CLEAN_AND_PROFILE_SQL}),
v AS ({S.union_all([f"SELECT {S.lit(c)} AS column_name, CAST({S.ident(c)} AS DOUBLE) AS v FROM cleaned" for c in _CONTINUOUS_SQL_COLS])}),
q AS (SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75
      FROM v GROUP BY column_name)
SELECT column_name, n, p25, p50, p75, min(v) FILTER (WHERE v >= p25 - 1.5 * (p75 - p25)) AS lower_whisker,
       max(v) FILTER (WHERE v <= p75 + 1.5 * (p75 - p25)) AS upper_whisker,
       count(*) FILTER (WHERE v < p25 - 1.5 * (p75 - p25) OR v > p75 + 1.5 * (p75 - p25)) AS outliers
FROM v JOIN q USING (column_name) GROUP BY ALL
"""


# ------------------------------------------------------------------ training table

def training_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned feature table with two rate-imputed smoking columns, squared age and
    root pressure, written as CSV with header."""
    df = exams(spark, tables_dir)
    table = build_training_features(df)
    write_csv(table, out_dir or work_dir(spark, "clinical_training_features"))
    return table


def build_training_features(df: DataFrame) -> DataFrame:
    """The shared cleaning of both training branches (rows with a present target)."""
    base = df.where(F.col("target").isNotNull()).select(*TRAINING_COLUMNS, "smoke")
    # Every model keeps these rows as vectors, in the portions in which they are read here.
    base = M.spread_for_vectors(base, base.count(), len(base.columns)).persist()
    above = ["fbs", "prop", "nitr", "pro", "diuretic", "exang"]
    # Every mode in one pass; slope counts only its valid codes.
    m = C.mode_values(base, ["painloc", "painexer", *above, "slope"], {"slope": [1, 2, 3]})
    out = C.fill_mode(base, ["painloc", "painexer"], known=m)
    out = C.repair_above(out, above, 1, known=m)
    out = C.repair_domain(out, {"slope": [1, 2, 3]}, mode_of="valid", known=m)
    out = C.clip(out, {"trestbps": (100.0, None), "oldpeak": (0.0, 4.0)})
    out = C.fill_mean(out, ["thaldur", "thalach"], decimals=1)
    out = C.fill_by_skew(out, ["trestbps", "oldpeak"], 0.5, 1)
    src1 = C.band_rate(F.col("age"), AGE_SMOKING_RATES)
    female = C.band_rate(F.col("age"), AGE_SEX_SMOKING_RATES[0])
    male = C.band_rate(F.col("age"), AGE_SEX_SMOKING_RATES[1])
    src2 = F.when(F.col("sex") == 0, female).when(F.col("sex") == 1, male)
    out = C.impute_expected(out, "smoke", src1, "smoking_src1")
    out = C.impute_expected(out, "smoke", src2, "smoking_src2")
    out = out.withColumn("age_squared", F.pow(F.col("age").cast("double"), 2)).withColumn(
        "trestbps_sqrt", F.sqrt(F.col("trestbps")))
    return out.drop("smoke")


def _training_sql() -> str:
    fills = []
    for c in ("painloc", "painexer"):
        fills.append(f"coalesce({c}, {_mode_sql_t(c)}) AS {c}")
    for c in ("fbs", "prop", "nitr", "pro", "diuretic", "exang"):
        fills.append(f"CASE WHEN {c} <= 1 THEN {c} ELSE {_mode_sql_t(c)} END AS {c}")
    fills.append(f"CASE WHEN slope IN (1, 2, 3) THEN slope ELSE {_mode_sql_t('slope', [1, 2, 3])} END AS slope")
    return f"""
WITH b AS (SELECT * FROM heart_exams WHERE target IS NOT NULL),
c AS (SELECT record_no, age, sex, cp, target, smoke, {', '.join(fills)},
             CASE WHEN trestbps < 100 THEN 100.0 ELSE trestbps END AS trestbps,
             CASE WHEN oldpeak < 0 THEN 0.0 WHEN oldpeak > 4 THEN 4.0 ELSE oldpeak END AS oldpeak,
             thaldur, thalach FROM b),
s AS (SELECT round_even(avg(thaldur) * 10, 0) / 10 AS m_thaldur, round_even(avg(thalach) * 10, 0) / 10 AS m_thalach,
             CASE WHEN abs(skewness(trestbps)) < 0.5 THEN round_even(avg(trestbps) * 10, 0) / 10
                  ELSE quantile_cont(trestbps, 0.5) END AS f_trestbps,
             CASE WHEN abs(skewness(oldpeak)) < 0.5 THEN round_even(avg(oldpeak) * 10, 0) / 10
                  ELSE quantile_cont(oldpeak, 0.5) END AS f_oldpeak FROM c),
t AS (SELECT c.record_no, c.age, c.sex, c.painloc, c.painexer, c.cp,
             coalesce(c.trestbps, s.f_trestbps) AS trestbps, c.fbs, c.prop, c.nitr, c.pro, c.diuretic,
             coalesce(c.thaldur, s.m_thaldur) AS thaldur, coalesce(c.thalach, s.m_thalach) AS thalach,
             c.exang, coalesce(c.oldpeak, s.f_oldpeak) AS oldpeak, c.slope, c.target,
             CASE WHEN c.smoke IN (0, 1) THEN CAST(c.smoke AS DOUBLE) ELSE {_band_sql('c.age', AGE_SMOKING_RATES)} END
               AS smoking_src1,
             CASE WHEN c.smoke IN (0, 1) THEN CAST(c.smoke AS DOUBLE)
                  WHEN c.sex = 0 THEN {_band_sql('c.age', AGE_SEX_SMOKING_RATES[0])}
                  WHEN c.sex = 1 THEN {_band_sql('c.age', AGE_SEX_SMOKING_RATES[1])} END AS smoking_src2
      FROM c, s)
SELECT *, pow(CAST(age AS DOUBLE), 2) AS age_squared, sqrt(trestbps) AS trestbps_sqrt FROM t
"""


def _mode_sql_t(c: str, valid=None) -> str:
    cond = f"{c} IN ({', '.join(map(str, valid))})" if valid else f"{c} IS NOT NULL"
    return f"(SELECT {c} FROM heart_exams WHERE target IS NOT NULL AND {cond} GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


TRAINING_FEATURES_SQL = _training_sql()


# ------------------------------------------------------------------------- models

def _features(df: DataFrame, exclude) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def _fit_holdout(table: DataFrame, feats: list[str], classifier, split_col: str = "split") -> tuple:
    data = M.cast_features(table, feats).withColumn("label", F.col("target").cast("double"))
    train = data.where(F.col(split_col) == "train")
    test = data.where(F.col(split_col) == "test")
    model = M.imputed_pipeline(feats, classifier, "label").fit(train)
    pred = model.transform(test)
    stats = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).first()
    return model, pred, int(stats["n"]), stats["acc"]


def linear_svm(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Linear SVM (at most 100 iterations) on the squared-age branch; holdout accuracy."""
    table = build_training_features(exams(spark, tables_dir))
    split = random_split(table, 0.1, F.col("record_no"), seed, "holdout")
    feats = _features(table, ["record_no", "target", "trestbps_sqrt"])
    _, _, n, acc = _fit_holdout(split, feats, LinearSVC(maxIter=100))
    return spark.createDataFrame([(n, acc)], "test_rows long, test_accuracy double")


def _rbf_fit(table: DataFrame, feats: list[str], seed: int, n_components: int, split_col: str = "split"):
    data = M.cast_features(table, feats)
    train = data.where(F.col(split_col) == "train")
    # Missing features take the training mean before the kernel features are built.
    means = train.agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(c).alias(c) for c in feats]).first().asDict()
    data = data.fillna({c: (means[c] if means[c] is not None else 0.0) for c in feats})
    var = M.overall_variance(data.where(F.col(split_col) == "train"), feats)
    gamma = 1.0 / (len(feats) * var) if var > 0 else 1.0
    w, b = M.rbf_feature_params(len(feats), gamma, n_components, seed)
    data = M.spread_for_vectors(data, means["_rows"], n_components)
    data = M.rbf_features(data, feats, w, b).withColumn("label", F.col("target").cast("double"))
    model = LinearSVC(maxIter=100, labelCol="label").fit(data.where(F.col(split_col) == "train"))
    pred = model.transform(data.where(F.col(split_col) == "test"))
    stats = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).first()
    return int(stats["n"]), stats["acc"]


def rbf_svm_approx(spark: SparkSession, tables_dir: str, seed: int = SEED, n_components: int = 200) -> DataFrame:
    """RBF-kernel SVM approximated by random Fourier features and a linear SVM."""
    table = build_training_features(exams(spark, tables_dir))
    split = exact_split(table, 0.1, F.col("record_no"), seed, "holdout_exact")
    feats = _features(table, ["record_no", "target", "trestbps_sqrt"])
    n, acc = _rbf_fit(split, feats, seed, n_components)
    return spark.createDataFrame([(n, acc, n_components)], "test_rows long, test_accuracy double, n_components int")


def two_branch_training(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Linear and kernel SVM on the squared branch, logistic regression on the root branch,
    all after one shared cleaning; holdout accuracy of each."""
    table = build_training_features(exams(spark, tables_dir)).persist()
    split = random_split(table, 0.1, F.col("record_no"), seed, "holdout").persist()
    squared = _features(table, ["record_no", "target", "trestbps_sqrt"])
    root = _features(table, ["record_no", "target", "age_squared"])
    rows = []
    _, _, n, acc = _fit_holdout(split, squared, LinearSVC(maxIter=100))
    rows.append(("linear_svm", "squared", n, acc))
    n, acc = _rbf_fit(split, squared, seed, 200)
    rows.append(("rbf_svm", "squared", n, acc))
    _, _, n, acc = _fit_holdout(split, root, LogisticRegression())
    rows.append(("logistic", "root", n, acc))
    return spark.createDataFrame(rows, "model string, feature_set string, test_rows long, test_accuracy double")


def cv_grid_search(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """5-fold stratified cross-validation of logistic regression over C in 0.01 ... 100."""
    df = exams(spark, tables_dir)
    table = build_training_features(df)
    split = stratified_split(table, "target", 0.1, F.col("record_no"), seed, "stratified")
    train = split.where(F.col("split") == "train").drop("split")
    feats = _features(table, ["record_no", "target"])
    train = fold_column(train, "target", 5, F.col("record_no"), seed, "folds")
    train = M.cast_features(train, feats).withColumn("label", F.col("target").cast("double")).persist()
    n = train.count()
    cs = [0.01, 0.1, 1.0, 10.0, 100.0]
    lr = LogisticRegression(standardization=False, maxIter=100)
    pipe = M.imputed_pipeline(feats, lr, "label")
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (n * c) for c in cs]).build()
    ev = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    _, means, stds = M.tune(pipe, grid, train, ev, fold_col="fold", folds=5, seed=seed)
    best = M.select_best([(str(i), m) for i, m in enumerate(means)])
    rows = [(c, float(m), float(s), str(i) == best) for i, (c, m, s) in enumerate(zip(cs, means, stds))]
    return spark.createDataFrame(rows, "C double, mean_accuracy double, std_accuracy double, best boolean")


def rule_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the stand-in rule "exang = 1 or oldpeak >= 2" predicting the target."""
    df = exams(spark, tables_dir).where(F.col("target").isin(0, 1))
    rule = F.coalesce((F.col("exang") == 1) | (present_value(df, "oldpeak") >= 2), F.lit(False))
    pred = df.select(F.col("target").alias("label"), rule.cast("int").alias("prediction"))
    return M.classification_report(pred, [0, 1])


RULE_CLASSIFICATION_REPORT_SQL = """
WITH p AS (SELECT target AS a, CASE WHEN exang = 1 OR (oldpeak >= 2 AND NOT isnan(oldpeak)) THEN 1 ELSE 0 END AS p
           FROM heart_exams WHERE target IN (0, 1)),
k AS (SELECT c AS cls,
             count(*) FILTER (WHERE a = c AND p = c) AS tp, count(*) FILTER (WHERE a <> c AND p = c) AS fp,
             count(*) FILTER (WHERE a = c AND p <> c) AS fn, count(*) FILTER (WHERE a = c) AS support,
             (SELECT count(*) FILTER (WHERE a = p) / count(*) FROM p) AS accuracy
      FROM p, (VALUES (0), (1)) v(c) GROUP BY c),
m AS (SELECT cls, tp, fp, fn, support, accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM k),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT CAST(cls AS VARCHAR) AS label, tp, fp, fn, precision, recall, f1, support, accuracy FROM f
UNION ALL
SELECT 'macro avg', NULL, NULL, NULL, avg(precision), avg(recall), avg(f1), sum(support), any_value(accuracy) FROM f
UNION ALL
SELECT 'weighted avg', NULL, NULL, NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support), any_value(accuracy) FROM f
"""


def score_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of ST depression as a score for the target."""
    df = exams(spark, tables_dir)
    data = df.where(F.col("target").isin(0, 1) & present_value(df, "oldpeak").isNotNull())
    return M.roc_auc_exact(data, "oldpeak", "target")


SCORE_ROC_AUC_SQL = """
WITH d AS (SELECT oldpeak AS s, target FROM heart_exams
           WHERE target IN (0, 1) AND oldpeak IS NOT NULL AND NOT isnan(oldpeak)),
r AS (SELECT s, target, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS mid FROM d),
c AS (SELECT count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg,
             sum(mid) FILTER (WHERE target = 1) AS rs FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       pos AS positives, neg AS negatives FROM c
"""


# ------------------------------------------------------ impute from pages and classify

CHART_URL = "https://stats.example.org/health/smoking/2022"
CHART_PHRASE = "daily smokers by age"
CHART_AGE_BANDS = [(15, 17), (18, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 74), (75, None)]
MODEL_COLUMNS = ["age", "sex", "painloc", "painexer", "cp", "trestbps", "smoke", "fbs", "prop", "nitr",
                 "pro", "diuretic", "thaldur", "thalach", "exang", "oldpeak", "slope", "target"]


def chart_age_rates(spark: SparkSession, tables_dir: str) -> list[tuple]:
    """Smoking rate per inclusive age band from the latest chart page (percent / 100)."""
    pages = read_table(spark, tables_dir, "health_pages").where(F.col("url") == CHART_URL)
    latest = pages.orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()).limit(1)
    series = chart_series(latest, CHART_PHRASE, 7).orderBy("position").collect()  # eight values
    return [(lo, hi, r["value"] / 100.0) for (lo, hi), r in zip(CHART_AGE_BANDS, series, strict=bool(series))]


def labelled_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exams with a target.  The export's last two records carry no data and go first, from
    the whole table, so that no labelled exam is taken for one of them."""
    return drop_last(exams(spark, tables_dir), 2, "record_no").where(F.col("target").isNotNull())


def impute_and_repair(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Repairs the modeling columns and draws missing smoking status at chart-page rates.

    Modes and means come from all exams, those without a label too.  Missing pressures are filled, low ones kept.
    """
    everyone = exams(spark, tables_dir)
    base = labelled_exams(spark, tables_dir).select("record_no", *MODEL_COLUMNS)
    base = M.spread_for_vectors(base, base.count(), len(base.columns))
    flags = ["painloc", "painexer", "fbs", "prop", "nitr", "pro", "diuretic", "exang"]
    out = C.repair_domain(base, {**{f: [0, 1] for f in flags}, "cp": [1, 2, 3, 4], "slope": [1, 2, 3]}, fit_on=everyone)
    out = C.repair_range(out, "oldpeak", 0.0, 4.0, basis="all", fit_on=everyone)
    out = C.fill_mean(out, ["trestbps", "thaldur", "thalach"], fit_on=everyone)
    rates = chart_age_rates(spark, tables_dir)
    rate = C.band_rate(F.col("age"), rates) if rates else F.lit(None).cast("double")
    out = C.impute_bernoulli(out, "smoke", rate, F.col("record_no"), seed, "smoke", "smoke")
    return out


def model_family_comparison(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Logistic regression, decision tree and random forest with default settings; the
    most accurate on a seeded 10% holdout is marked best; confusion matrices of all."""
    data = impute_and_repair(spark, tables_dir, seed)
    split = random_split(data, 0.1, F.col("record_no"), seed, "holdout").persist()
    feats = [c for c in MODEL_COLUMNS if c != "target"]
    results = []
    for name in ("logistic", "tree", "forest"):
        _, pred, n, acc = _fit_holdout(split, feats, M.family(name, seed))
        results.append((name, acc, M.confusion_matrix(pred, [0, 1])))
    best = M.select_best([(n, a) for n, a, _ in results])
    out = None
    for name, acc, cm in results:
        part = cm.select(F.lit(name).alias("model"), "actual", "predicted", "n",
                         F.lit(acc).cast("double").alias("accuracy"), F.lit(name == best).alias("best"))
        out = part if out is None else out.unionByName(part)
    return out



def list_age_sex_rates(spark: SparkSession, tables_dir: str) -> dict[int, list[tuple]]:
    """Smoking rate per inclusive age band and sex from the latest list page."""
    from tablewright.plans.pages import smoking_rates_by_age_sex

    rows = smoking_rates_by_age_sex(spark, tables_dir).collect()  # a few bands per sex
    out: dict[int, list[tuple]] = {0: [], 1: []}
    for r in sorted(rows, key=lambda r: (r["sex"], r["lo"])):
        out[r["sex"]].append((r["lo"], r["hi"], r["rate"]))
    return out


TUNING_FOLDS, TUNING_C = 5, [0.01, 0.1, 1.0, 10.0, 100.0]


def impute_and_classify(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        trees: Sequence[int] = (50, 100), depths: Sequence[int] = (5, 10)) -> DataFrame:
    """Repair, impute smoking from the chart page (by age) and the list page (by age and
    sex), combine the two draws, split with exact class quotas, tune logistic regression
    and a random forest by 5-fold cross-validated accuracy, and report the best family's
    test classification report.

    Every fold has an even share of both classes.  Forests of every size in ``trees`` and every
    depth in ``depths`` (30 at most) are tried.
    """
    data = impute_and_repair(spark, tables_dir, seed).withColumnRenamed("smoke", "smoke_chart")
    raw_smoke = labelled_exams(spark, tables_dir).select("record_no", F.col("smoke").alias("smoke_raw"))
    data = data.join(raw_smoke, "record_no")
    by_sex = list_age_sex_rates(spark, tables_dir)
    rate = F.when(F.col("sex") == 0, C.band_rate(F.col("age"), by_sex[0]) if by_sex[0] else F.lit(None)).when(
        F.col("sex") == 1, C.band_rate(F.col("age"), by_sex[1]) if by_sex[1] else F.lit(None))
    data = C.impute_bernoulli(data, "smoke_raw", rate, F.col("record_no"), seed, "smoke_list", "smoke_list")
    data = C.impute_any(data, "smoke_raw", [F.col("smoke_chart"), F.col("smoke_list")], "smoke").drop(
        "smoke_raw", "smoke_chart", "smoke_list")
    split = stratified_split(data, "target", 0.1, F.col("record_no"), seed, "stratified").persist()
    feats = [c for c in MODEL_COLUMNS if c != "target"]
    prepared = M.cast_features(split, feats).withColumn("label", F.col("target").cast("double"))
    train = fold_column(prepared.where(F.col("split") == "train"), "target", TUNING_FOLDS, F.col("record_no"), seed).persist()
    test = prepared.where(F.col("split") == "test")
    n = train.count()
    ev = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    lr = LogisticRegression()
    lr_grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (n * c) for c in TUNING_C]).build()
    rf = M.deep_forest(seed)
    rf_grid = ParamGridBuilder().addGrid(rf.numTrees, list(trees)).addGrid(rf.maxDepth, list(depths)).build()
    results = []
    for name, est, grid in (("logistic", lr, lr_grid), ("forest", rf, rf_grid)):
        model, means, _ = M.tune(M.tunable(feats, est, "label"), grid, train, ev, "fold", TUNING_FOLDS, seed)
        results.append((name, max(means), model))
    best = M.select_best([(name, score) for name, score, _ in results])
    model = next(m for name, _, m in results if name == best)
    report = M.classification_report(model.transform(test), [0, 1])
    cv = dict((name, score) for name, score, _ in results)[best]
    return report.select(F.lit(best).alias("model"), F.lit(cv).cast("double").alias("cv_accuracy"), "*")


# -------------------------------------------------------------------------- effect of smoking

EFFECT_TERMS = ["age", "sex", "smoke"]


def smoking_effect(spark: SparkSession, tables_dir: str, seed: int = SEED, copies: int = 20) -> DataFrame:
    """Log-odds of heart disease by age, sex and smoking, where missing smoking values are imputed many times.

    In each copy of the data every missing value is drawn anew at the rate of the age band.  The standard error combines the
    fits' own errors with how much their estimates differ (Rubin's rules).  Only counts per age, sex, smoking
    and disease are fitted, at most a few hundred per copy however many exams there are.
    """
    df = exams(spark, tables_dir)
    again = C.repeated_records(df, "record_no").select("record_no")
    rows = df.join(again, "record_no", "left_anti").where("target in (0, 1) and sex in (0, 1) and age >= 15").select(
        "record_no", "age", "sex", "target", F.when(F.col("smoke").isin(0, 1), F.col("smoke")).alias("smoke"))
    drawn = C.impute_bernoulli(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn("draw", F.concat_ws("#", "record_no", "copy")),
                               "smoke", C.band_rate(F.col("age"), AGE_SMOKING_RATES), F.col("draw"), seed, "smoke_filled", "smoking effect")
    keys = ["copy", "age", "sex", "smoke_filled", "target"]
    counts = drawn.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("smoke").isNull()).alias("imputed"))
    # One small table in a fixed order, so that the fits add up in the same order each time.
    counts = reliable_checkpoint(counts.repartition(1).sortWithinPartitions(*keys)).withColumnRenamed("smoke_filled", "smoke")
    n, imputed = counts.where("copy = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("imputed"), F.lit(0))).first()
    if counts.select("target").distinct().count() < 2:
        fits = []
    else:
        fits = [M.log_odds(counts.where(F.col("copy") == k), EFFECT_TERMS, "target", "n") for k in range(1, copies + 1)]
    out = []
    for k, term in enumerate(["intercept", *EFFECT_TERMS]):
        if not fits:
            out.append((term, n, imputed, None, None, None, None))
            continue
        estimates, errors = [f[k][0] for f in fits], [f[k][1] for f in fits]
        within, between = mean(e * e for e in errors), variance(estimates)
        out.append((term, n, imputed, mean(estimates), within, between, (within + (1 + 1 / copies) * between) ** 0.5))
    return spark.createDataFrame(out, "term string, n long, imputed long, estimate double, within_var double, between_var double, std_error double")
