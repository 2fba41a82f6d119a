"""Wine jobs over ``wine_samples``: staged cleaning, scaling, feature sets, a
multinomial classifier, champion/challenger promotion and a noise test.

The selection job stages its tables in the catalog (raw, cleaned, normalized and
the two feature tables), each replaced on every run, so a rerun after a stop
starts again from the raw table.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, keyed_normal
from tablewright.operators import models as M
from tablewright.operators import profile as P
from tablewright.operators.clean import drop_incomplete, filter_zscore
from tablewright.operators.models import pairwise_products
from tablewright.operators.sampling import copy_key, exact_split
from tablewright.plans import sql as S
from tablewright.session import read_table, work_dir
from tablewright.sources.tables import materialize, save_table

FEATURES = ["Alcohol", "Malic_acid", "Ash", "Acl", "Mg", "Phenols", "Flavanoids", "Nonflavanoid_phenols",
            "Proanth", "Color_int", "Hue", "OD", "Proline"]
LABEL = "Wine"
SEED = 42


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples")


def clean(df: DataFrame, k: float = 3.0, tol: float = 0.01) -> DataFrame:
    """Incomplete rows dropped, then sequential z-score filtering column by column."""
    return filter_zscore(drop_incomplete(df), FEATURES, k, tol)


def clean_stage(spark: SparkSession, tables_dir: str, table: str = "wine_cleaned") -> DataFrame:
    """Stages the surviving rows as a catalog table (replaced on each run) and writes
    summary statistics of the cleaned numeric columns beside it."""
    cleaned = clean(samples(spark, tables_dir))
    staged = save_table(cleaned, table)
    P.describe(staged, FEATURES).write.mode("overwrite").parquet(work_dir(spark, "wine_clean_summary"))
    return staged


def _clean_sql() -> str:
    ctes = ["s0 AS (SELECT * FROM wine_samples WHERE " + " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in ["sample_id", LABEL, *FEATURES]) + ")"]
    for i, c in enumerate(FEATURES):
        prev = f"s{i}"
        stats = f"(SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM {prev})"
        ctes.append(f"s{i + 1} AS (SELECT {prev}.* FROM {prev}, {stats} st "
                    f"WHERE st.s IS NULL OR st.s = 0 OR abs({c} - st.m) / st.s - 3 < 0.01)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(FEATURES)}"


CLEAN_STAGE_SQL = _clean_sql()


def clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the label and every measurement of the cleaned samples."""
    columns = [LABEL, *FEATURES]
    return P.for_every_column(P.describe(clean(samples(spark, tables_dir)), columns), columns, ["count"])


CLEAN_SUMMARY_SQL = f"WITH cleaned AS ({CLEAN_STAGE_SQL})\n" + S.union_all([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max "
    "FROM cleaned" for c in [LABEL, *FEATURES]])


def exact_split_job(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.2 n) shuffled rows go to 'test'."""
    df = samples(spark, tables_dir)
    return split_samples(df, fraction, seed).select("sample_id", LABEL, "split")


def split_samples(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``exact_split`` in which repeated samples are drawn on their own."""
    return exact_split(df.withColumn("_key", copy_key(df, "sample_id")), fraction, F.col("_key"), seed, "split").drop("_key")


EXACT_SPLIT_JOB_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY sample_id) AS copy_no FROM wine_samples),
k AS (SELECT *, sample_id || CASE WHEN copy_no = 1 THEN '' ELSE '#' || copy_no END AS draw_key FROM c),
d AS (SELECT sample_id, Wine, draw_key, ('0x' || substr(md5('42:split:' || draw_key), 1, 8))::BIGINT
             / 4294967296.0 AS u FROM k),
n AS (SELECT CAST(ceil(count(*) * 0.2 - 1e-9) AS BIGINT) AS t FROM d)
SELECT sample_id, Wine, CASE WHEN row_number() OVER (ORDER BY u, draw_key) <= t THEN 'test' ELSE 'train' END AS split
FROM d, n
"""


# ------------------------------------------------------------------------ scaling

def fit_minmax(train: DataFrame, cols: list[str]) -> DataFrame:
    """``name, min, max, scale`` with scale = 1/(max - min), or 1 for a constant column."""
    one = train.agg(*[x for i, c in enumerate(cols) for x in (
        F.min(col(c)).cast("double").alias(f"min__{i}"), F.max(col(c)).cast("double").alias(f"max__{i}"))])
    entries = [F.struct(F.lit(c).alias("name"), F.col(f"min__{i}").alias("min"), F.col(f"max__{i}").alias("max"))
               for i, c in enumerate(cols)]
    params = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return params.withColumn("scale", F.when(F.col("max") > F.col("min"), F.lit(1.0) / (F.col("max") - F.col("min")))
                             .otherwise(F.lit(1.0)))


def apply_minmax(df: DataFrame, params: DataFrame) -> DataFrame:
    """``(x - min) * scale`` with the fitted parameters (one small row per column)."""
    p = {r["name"]: (r["min"], r["scale"]) for r in params.collect()}
    return df.select(*[((col(c).cast("double") - F.lit(p[c][0])) * F.lit(p[c][1])).alias(c) if c in p else col(c)
                       for c in df.columns])


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max parameters fitted on the training rows (sample_id mod 5 not 0); the scaled
    train and test tables are written beside them."""
    df = samples(spark, tables_dir)
    train = df.where(F.col("sample_id") % 5 != 0)
    params = fit_minmax(train, FEATURES)
    scaled = apply_minmax(df, params).withColumn(
        "split", F.when(F.col("sample_id") % 5 != 0, "train").otherwise("test"))
    scaled.write.mode("overwrite").partitionBy("split").parquet(work_dir(spark, "wine_scaled"))
    return params


MINMAX_SCALE_SQL = S.union_all([
    f"SELECT '{c}' AS name, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"CASE WHEN max({c}) > min({c}) THEN 1.0 / (max({c}) - min({c})) ELSE 1.0 END AS scale "
    f"FROM wine_samples WHERE sample_id % 5 <> 0" for c in FEATURES])


def pairwise_max(df: DataFrame, cols: list[str]) -> DataFrame:
    """``max_a_b`` for each pair: the larger present value (``greatest`` skips NULL)."""
    exprs = [F.greatest(col(a).cast("double"), col(b).cast("double")).alias(f"max_{a}_{b}")
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    return df.select("*", *exprs)


def pairwise_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 78 pairwise maxima of the 13 measurements, originals kept."""
    return pairwise_max(samples(spark, tables_dir), FEATURES)


PAIRWISE_MAX_JOB_SQL = "SELECT sample_id, " + ", ".join(
    f"greatest(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS max_{a}_{b}"
    for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]) + " FROM wine_samples"


def perturb(df: DataFrame, cols: list[str], std: float, key, seed: int = SEED, purpose: str = "noise") -> DataFrame:
    """Independent N(0, std) noise on every listed cell; NULL stays NULL; reproducible."""
    return df.select(*[(col(c).cast("double") + F.lit(std) * keyed_normal(seed, f"{purpose}:{c}", key)).alias(c)
                       if c in cols else col(c) for c in df.columns])


def noise_perturb(spark: SparkSession, tables_dir: str, std: float = 1.2, seed: int = SEED) -> DataFrame:
    """Every feature cell of every sample with Gaussian noise of std 1.2."""
    df = samples(spark, tables_dir)
    # Copies of a sample share its id; numbering the copies of each id keys their
    # draws apart.  The window is partitioned by id, so it spreads over all tasks.
    copy_no = F.row_number().over(Window.partitionBy("sample_id").orderBy(*[col(c) for c in FEATURES]))
    numbered = df.withColumn("_copy", copy_no)
    out = perturb(numbered, FEATURES, std, F.concat_ws("#", F.col("sample_id"), F.col("_copy")), seed)
    return out.drop("_copy")


# --------------------------------------------------------------------- classifiers

def _split_scaled(cleaned: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = split_samples(cleaned, 0.2, seed).persist()
    train = split.where(F.col("split") == "train")
    params = fit_minmax(train, FEATURES)
    scaled = apply_minmax(split, params).persist()
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test"), params


def _lr_fit(train: DataFrame, feats: list[str]):
    lr = LogisticRegression(family="multinomial", labelCol="label", featuresCol="features")
    pipe = Pipeline(stages=[M.assembler(feats), lr])
    return pipe.fit(train.withColumn("label", F.col(LABEL).cast("double")))


def multiclass_logistic(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Multinomial logistic regression on scaled features; validation confusion matrix."""
    cleaned = clean(samples(spark, tables_dir))
    train, test, _ = _split_scaled(cleaned, seed)
    model = _lr_fit(train, FEATURES)
    pred = model.transform(test.withColumn("label", F.col(LABEL).cast("double")))
    acc = M.accuracy(pred)
    return M.confusion_matrix(pred, [1, 2, 3]).withColumn("accuracy", F.lit(acc).cast("double"))


def _feature_sets(df: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    maxed = pairwise_max(df, FEATURES)
    prod = pairwise_products(df, FEATURES, include_self=False, joiner="*")
    max_cols = [f"max_{a}_{b}" for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
    prod_cols = [f"{a}*{b}" for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
    return {"base": (df, FEATURES), "max": (maxed, FEATURES + max_cols), "product": (prod, FEATURES + prod_cols)}


def _normalized(cleaned: DataFrame, seed: int) -> DataFrame:
    train, test, _ = _split_scaled(cleaned, seed)
    return train.unionByName(test)


def _selection(spark: SparkSession, tables_dir: str, seed: int = SEED, stage: bool = True):
    if stage:
        save_table(samples(spark, tables_dir), "wine_raw")
        materialize(spark, lambda raw: {"wine_clean": clean(raw)}, ["wine_raw"], drop=["wine_raw"])
        normalized = materialize(spark, lambda cleaned: {"wine_normalized": _normalized(cleaned, seed)}, ["wine_clean"])["wine_normalized"]
        wider = materialize(spark, lambda rows: {f"wine_features_{n}": df for n, (df, _) in _feature_sets(rows).items() if n != "base"}, ["wine_normalized"])
        tables = {n: wider.get(f"wine_features_{n}", normalized) for n in _feature_sets(normalized)}
    else:
        normalized = _normalized(clean(samples(spark, tables_dir)), seed)
        tables = {n: df for n, (df, _) in _feature_sets(normalized).items()}
    test = normalized.where(F.col("split") == "test")
    scores, fitted = [], {}
    for name, (_, feats) in _feature_sets(normalized).items():
        model = _lr_fit(tables[name].where(F.col("split") == "train"), feats)
        pred = model.transform(tables[name].where(F.col("split") == "test").withColumn("label", F.col(LABEL).cast("double")))
        scores.append((name, M.accuracy(pred)))
        fitted[name] = (model, feats)
    base = dict(scores)["base"]
    promoted = M.promote(base, [(n, a) for n, a in scores if n != "base"], 0.01, "base", "product")
    return scores, promoted, fitted, test


def feature_set_selection(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Validation accuracy of logistic regression per feature set and the promoted set, whose
    test under noise is written beside it."""
    scores, promoted, fitted, test = _selection(spark, tables_dir, seed, stage=True)
    accuracy_under_noise(dict(scores)[promoted], promoted, fitted, test.persist(), seed=seed).write.mode("overwrite").parquet(
        work_dir(spark, "wine_noise_test"))
    rows = [(n, float(a), n == promoted) for n, a in scores]
    return spark.createDataFrame(rows, "feature_set string, val_accuracy double, promoted boolean")


def noise_robustness(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The promoted model's accuracy on clean and on noisy validation rows."""
    scores, promoted, fitted, test = _selection(spark, tables_dir, seed, stage=False)
    return accuracy_under_noise(dict(scores)[promoted], promoted, fitted, test, seed=seed)


def accuracy_under_noise(clean_acc: float, promoted: str, fitted: dict, test: DataFrame, std: float = 1.2,
                     trials: int = 50, seed: int = SEED) -> DataFrame:
    """Clean accuracy of the promoted model and its mean over noisy copies of the validation
    rows, with a 95% normal interval (1.96 times the population std over sqrt(trials))."""
    spark, (model, _) = test.sparkSession, fitted[promoted]
    keyed = test.withColumn("_key", copy_key(test, "sample_id"))
    noisy = M.noise_trials(keyed, FEATURES, std, trials, F.col("_key"), seed, "robustness")
    derived = _feature_sets(noisy)[promoted][0]
    pred = model.transform(derived.withColumn("label", F.col(LABEL).cast("double")))
    per_trial = pred.groupBy("trial").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"))
    st = per_trial.agg(F.avg("acc").alias("m"), F.stddev_pop("acc").alias("sd")).first()
    z = 1.96
    se = (st["sd"] or 0.0) / math.sqrt(trials)
    row = (float(clean_acc), float(st["m"]), se, float(st["m"]) - z * se, float(st["m"]) + z * se, trials)
    return spark.createDataFrame([row], "clean_accuracy double, noisy_mean double, se double, ci_low double, "
                                        "ci_high double, trials int")
