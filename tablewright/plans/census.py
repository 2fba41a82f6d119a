"""Census jobs over ``census_people`` (a headerless export with padded strings) and the
``marital_rates`` lookup."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import col, columns_of_kind
from tablewright.operators import models as M
from tablewright.operators import profile as P
from tablewright.operators.clean import drop_incomplete, row_identity
from tablewright.operators.models import pairwise_products
from tablewright.operators.ranking import COMMON_VALUES, global_rank, running_total, with_codes
from tablewright.operators.sampling import random_split
from tablewright.session import read_table, work_dir
from tablewright.sources.files import write_csv

# Declared schema of the headerless export.
CENSUS_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()), T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.FloatType()), T.StructField("education", T.StringType()),
    T.StructField("education_num", T.FloatType()), T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()), T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.FloatType()), T.StructField("capital_loss", T.FloatType()),
    T.StructField("hours_per_week", T.FloatType()), T.StructField("native_country", T.StringType()),
    T.StructField("income", T.StringType()),
])
STRING_COLUMNS = [f.name for f in CENSUS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
INTEGER_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_people")


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marital_rates")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strips leading and trailing spaces in every string column."""
    strings = set(columns_of_kind(df, "string"))
    return df.select(*[F.trim(col(c)).alias(c) if c in strings else col(c) for c in df.columns])


def cast_floats_to_int(df: DataFrame) -> DataFrame:
    """Every float column to integer, truncating toward zero (NULL when it cannot fit)."""
    floats = set(columns_of_kind(df, "float"))
    return df.select(*[col(c).try_cast("int").alias(c) if c in floats else col(c) for c in df.columns])


def capital_gain_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean capital gain per trimmed marital status; a NULL status is a group."""
    df = people(spark, tables_dir)
    return df.groupBy(F.trim(F.col("marital_status")).alias("marital_status")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("capital_gain").cast("double")).alias("mean_capital_gain"))


CAPITAL_GAIN_BY_STATUS_SQL = """
SELECT trim(marital_status) AS marital_status, count(*) AS "rows",
       avg(CAST(capital_gain AS DOUBLE)) AS mean_capital_gain
FROM census_people GROUP BY 1
"""


def label_encode_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``<c>_encoded``: the 0-based position of the value among the sorted distinct
    present values of ``c`` (code-point order); NULL stays NULL.

    The dictionaries (distinct values per column) are ranked with a running count
    and looked up one per column; neither NULLs nor frequent values gather in one task.
    """
    long = P.to_long(df, cols, cast="string").where(F.col("value").isNotNull())
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    # Every column's join reads the ranked dictionaries, so they are computed once.
    ranked = running_total(values, ["value"], "_one", ["column_name"], "_pos").persist()
    totals = {r[0]: r[1] for r in ranked.groupBy("column_name").agg(F.sum("_n")).collect()}  # one row per column
    out = df
    for c in cols:
        codes = ranked.where(F.col("column_name") == c).select(
            "value", (F.col("_pos") - 1).cast("int").alias("code"), (F.col("_n") * COMMON_VALUES > totals.get(c, 0)).alias("common"))
        out = with_codes(out, col(c), codes, f"{c}_encoded")
    return out


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed string column and its sorted-position code."""
    df = trim_strings(people(spark, tables_dir))
    out = label_encode_frame(df, STRING_COLUMNS)
    return out.select(*[x for c in STRING_COLUMNS for x in (c, f"{c}_encoded")])


LABEL_ENCODE_SQL = "SELECT " + ", ".join(
    f"trim({c}) AS {c}, CAST(CASE WHEN {c} IS NULL THEN NULL ELSE "
    f"dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY trim({c})) - 1 END AS INTEGER) AS {c}_encoded"
    for c in STRING_COLUMNS) + " FROM census_people"


#: A lookup with at most this many rows may be copied to every executor.
BROADCAST_LOOKUP = 100_000


def full_outer_lookup(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Full outer equi-join with a small lookup, without shuffling the large side.

    Matching rows and unmatched large-side rows come from a left join on the
    broadcast lookup; lookup rows without a match (found against the distinct keys
    of the large side) are appended with NULL large-side columns.  A hot key then
    costs nothing extra, unlike a shuffled full outer join, which a larger lookup gets.
    """
    if lookup.count() > BROADCAST_LOOKUP:
        return df.join(lookup, df[left_on] == lookup[right_on], "full_outer")
    left = df.join(F.broadcast(lookup), df[left_on] == lookup[right_on], "left")
    keys = df.select(F.col(left_on).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = lookup.join(keys, lookup[right_on] == keys["__k"], "left_anti")
    return left.unionByName(unmatched, allowMissingColumns=True)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and present values per column after typing and trimming, before incomplete rows go."""
    typed = trim_strings(cast_floats_to_int(people(spark, tables_dir)))
    return P.null_counts(typed).select("column_name", "missing", "present")


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) - count({v}) AS missing, count({v}) AS present FROM census_people"
    for f in CENSUS_SCHEMA.fields
    for v in [f"try_cast(trunc({f.name}) AS INTEGER)" if isinstance(f.dataType, T.FloatType) else f.name])


# -------------------------------------------------------------------------- income

def income_label(income: Column) -> Column:
    """1 for more than 50K, 0 for up to 50K, with or without a trailing dot; else NULL."""
    return F.when(income.isin(">50K", ">50K."), 1.0).when(income.isin("<=50K", "<=50K."), 0.0)


def income_by_status(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Errors of an income classifier per marital status, on a fifth of the people that it has not seen.

    Each row is held out by a draw of its own; equal rows are numbered for that, in parallel.  Logistic regression on hashed
    features bears missing and unseen values, so no row is dropped for them.
    """
    rows = trim_strings(people(spark, tables_dir))
    named = rows.withColumn("_same", F.hex(row_identity(rows, rows.columns))).withColumn("label", income_label(F.col("income"))).where("label is not null")
    numbered = global_rank(named, ["_same"], ["_same"], "_copy")
    numeric = columns_of_kind(rows, "numeric")
    strings = [c for c in columns_of_kind(rows, "string") if c != "income"]
    marked = M.with_missing_marked(numbered.withColumn("status", F.col("marital_status")), numeric, strings)
    split = random_split(marked, 0.2, F.concat_ws("#", "_same", "_copy"), seed, "income")
    model = Pipeline(stages=[M.hashed_features(numeric, strings), LogisticRegression(maxIter=50, regParam=0.001)]).fit(split.where("split = 'train'"))
    return M.errors_by_group(model.transform(split.where("split = 'test'")), "status").withColumnRenamed("status", "marital_status")


SPLIT_COLUMNS = ["education", "marital_status", "sex"]


def population_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population, share of high incomes and median working hours by education, marital status and sex, with all subtotals.

    A respondent stands for ``fnlwgt`` people.  Respondents are first added up per group and number of hours, so
    the medians are read off one row per number of hours.
    """
    rows = trim_strings(cast_floats_to_int(people(spark, tables_dir))).where("fnlwgt >= 1")
    weight, high = F.col("fnlwgt").cast("long"), income_label(F.col("income"))
    hours = "hours_per_week"
    subsets = [[c for k, c in enumerate(SPLIT_COLUMNS) if use >> k & 1] for use in range(1 << len(SPLIT_COLUMNS))]
    used = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SPLIT_COLUMNS])
    cells = rows.groupingSets([[*s, hours] for s in subsets], *SPLIT_COLUMNS, hours).agg(
        F.when(used == "", "all").otherwise(used).alias("split_by"), F.count(F.lit(1)).alias("respondents"), F.sum(weight).alias("people"),
        F.sum(weight * high).alias("high"), F.sum(F.when(high.isNotNull(), weight)).alias("known"))
    group = Window.partitionBy("split_by", *SPLIT_COLUMNS)
    at_work = F.when(F.col(hours).isNotNull(), F.col("people"))
    up_to = F.sum(at_work).over(group.orderBy(hours).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = cells.withColumn("_half", 2 * up_to >= F.sum(at_work).over(group))
    return half.groupBy("split_by", *SPLIT_COLUMNS).agg(
        F.sum("respondents").alias("respondents"), F.sum("people").alias("people"),
        F.try_divide(F.sum("high"), F.sum("known")).alias("high_income_share"), F.min(F.when(F.col("_half"), F.col(hours))).alias("median_hours"))


POPULATION_ESTIMATES_SQL = """
WITH t AS (SELECT trim(education) AS education, trim(marital_status) AS marital_status, trim(sex) AS sex,
                  try_cast(trunc(fnlwgt) AS INTEGER) AS weight, try_cast(trunc(hours_per_week) AS INTEGER) AS hours,
                  CASE rtrim(trim(income), '.') WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS high
           FROM census_people),
split AS (SELECT concat_ws('+', CASE WHEN e THEN 'education' END, CASE WHEN m THEN 'marital_status' END, CASE WHEN s THEN 'sex' END) AS used,
                 CASE WHEN e THEN education END AS education, CASE WHEN m THEN marital_status END AS marital_status,
                 CASE WHEN s THEN sex END AS sex, weight, hours, high
          FROM t, (VALUES (true), (false)) a(e), (VALUES (true), (false)) b(m), (VALUES (true), (false)) c(s) WHERE weight >= 1),
ordered AS (SELECT *, sum(CASE WHEN hours IS NOT NULL THEN weight END) OVER (PARTITION BY used, education, marital_status, sex) AS at_work,
                   sum(CASE WHEN hours IS NOT NULL THEN weight END) OVER (PARTITION BY used, education, marital_status, sex ORDER BY hours) AS up_to
            FROM split)
SELECT CASE used WHEN '' THEN 'all' ELSE used END AS split_by, education, marital_status, sex, count(*) AS respondents,
       CAST(sum(weight) AS BIGINT) AS people, sum(weight * high) / sum(CASE WHEN high IS NOT NULL THEN weight END) AS high_income_share,
       min(CASE WHEN 2 * up_to >= at_work THEN hours END) AS median_hours
FROM ordered GROUP BY used, education, marital_status, sex
"""


def prepare(df: DataFrame) -> DataFrame:
    """Types and trims raw rows, drops incomplete ones and adds the pairwise products."""
    typed = trim_strings(cast_floats_to_int(df))
    complete = drop_incomplete(typed)
    return pairwise_products(complete, INTEGER_COLUMNS, include_self=True, cast="long")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The headerless census export, typed by the declared schema (no inference);
    padding spaces are kept so that trimming is an explicit step."""
    return (spark.read.schema(CENSUS_SCHEMA).option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def prepare_and_enrich_rows(raw: DataFrame, lookup: DataFrame, out_dir: str) -> DataFrame:
    """Typed, trimmed, complete census rows with products, full-outer-joined to the
    marital-status rates; also writes the null counts after typing, the status means,
    the divorced rows and the joined table (CSV with header)."""
    typed = trim_strings(cast_floats_to_int(raw))
    P.null_counts(typed).write.mode("overwrite").parquet(f"{out_dir}/null_counts")
    prepared = prepare(raw)
    P.group_mean(typed, ["marital_status"], "capital_gain", "mean_capital_gain").write.mode(
        "overwrite").parquet(f"{out_dir}/capital_gain_by_status")
    prepared.where(F.col("marital_status") == "Divorced").write.mode("overwrite").parquet(f"{out_dir}/divorced")
    joined = full_outer_lookup(prepared, lookup, "marital_status", "marital_status_statistics")
    write_csv(joined, f"{out_dir}/joined")
    return joined


def prepare_and_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``prepare_and_enrich_rows`` over the census table read with the declared schema."""
    raw = spark.read.schema(CENSUS_SCHEMA).parquet(f"{tables_dir}/census_people.parquet")
    return prepare_and_enrich_rows(raw, rates(spark, tables_dir),
                                   out_dir or work_dir(spark, "census_prepare_and_enrich"))


_PRODUCTS = [(a, b) for i, a in enumerate(INTEGER_COLUMNS) for b in INTEGER_COLUMNS[i:]]

PREPARE_AND_ENRICH_SQL = f"""
WITH t AS (
  SELECT age, trim(workclass) AS workclass, CAST(trunc(fnlwgt) AS INTEGER) AS fnlwgt, trim(education) AS education,
         CAST(trunc(education_num) AS INTEGER) AS education_num, trim(marital_status) AS marital_status,
         trim(occupation) AS occupation, trim(relationship) AS relationship, trim(race) AS race, trim(sex) AS sex,
         CAST(trunc(capital_gain) AS INTEGER) AS capital_gain, CAST(trunc(capital_loss) AS INTEGER) AS capital_loss,
         CAST(trunc(hours_per_week) AS INTEGER) AS hours_per_week, trim(native_country) AS native_country,
         trim(income) AS income
  FROM census_people),
c AS (SELECT *, {', '.join(f'CAST({a} AS BIGINT) * CAST({b} AS BIGINT) AS {a}_x_{b}' for a, b in _PRODUCTS)}
      FROM t WHERE {' AND '.join(f'{f.name} IS NOT NULL' for f in CENSUS_SCHEMA.fields)})
SELECT c.*, r.marital_status_statistics, r.male, r.female
FROM c FULL OUTER JOIN marital_rates r ON c.marital_status = r.marital_status_statistics
"""
