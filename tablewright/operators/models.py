"""Model training, tuning and evaluation on MLlib.

Metrics are plain aggregates over a predictions frame, so they are exact and
distributed.  Feature stages that must be refitted inside cross-validation are
``Transformer``/``Estimator`` classes with real ``Param``s.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.util import inheritable_thread_target

from tablewright.functions.columns import col, keyed_normal, missing, present_value
from tablewright.operators.ranking import COMMON_VALUES, running_total, with_codes

# ------------------------------------------------------------------ feature stages


class PairwiseProduct(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``a_x_b`` (or a custom joiner) for each pair of input columns in one projection."""

    includeSelf = Param(Params._dummy(), "includeSelf", "also add squares a_x_a",
                        typeConverter=TypeConverters.toBoolean)
    joiner = Param(Params._dummy(), "joiner", "text between the two names", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, includeSelf=False, joiner="_x_"):
        super().__init__()
        self._setDefault(includeSelf=False, joiner="_x_")
        self._set(**self._input_kwargs)

    def outputNames(self) -> list[str]:
        cols, j = self.getInputCols(), self.getOrDefault(self.joiner)
        keep_self = self.getOrDefault(self.includeSelf)
        return [f"{a}{j}{b}" for i, a in enumerate(cols) for b in cols[i if keep_self else i + 1:]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pairwise_products(dataset, self.getInputCols(), self.getOrDefault(self.includeSelf),
                                 self.getOrDefault(self.joiner))


class SquareFeatures(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<c>_squared`` for each input column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def outputNames(self) -> list[str]:
        return [f"{c}_squared" for c in self.getInputCols()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", *[F.pow(col(c).cast("double"), 2).alias(f"{c}_squared")
                                     for c in self.getInputCols()])


def pairwise_products(df: DataFrame, cols: Sequence[str], include_self: bool = False,
                      joiner: str = "_x_", cast: str = "double") -> DataFrame:
    """Product of each pair (widened to ``cast`` first, so integers cannot overflow)."""
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i if include_self else i + 1:]:
            exprs.append((col(a).cast(cast) * col(b).cast(cast)).alias(f"{a}{joiner}{b}"))
    return df.select("*", *exprs)


def frequency_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, index``: each column's present values by falling frequency,
    ties by value (code-point order), index 0 the most frequent.

    Counting combines map-side and the ranking is distributed, so a high-cardinality
    column (ticket numbers) never passes through the Spark driver.
    """
    from tablewright.operators.profile import to_long

    long = to_long(df, cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    ranked = running_total(counts, [F.col("n").desc(), F.col("value")], "_one", ["column_name"], "_pos")
    return ranked.select("column_name", "value", (F.col("_pos") - 1).cast("int").alias("index"))


def apply_frequency_dictionary(df: DataFrame, dictionary: DataFrame, cols: Sequence[str],
                               outs: Sequence[str], cast: str = "int") -> DataFrame:
    """Looks each column up in its dictionary; NULL and unseen values get index 0."""
    for c, o in zip(cols, outs):
        codes = dictionary.where(F.col("column_name") == c).select(
            "value", F.col("index").alias("code"), (F.col("index") < COMMON_VALUES).alias("common"))
        df = with_codes(df, col(c).cast("string"), codes, o).withColumn(o, F.coalesce(F.col(o), F.lit(0)).cast(cast))
    return df


class FrequencyEncoder(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Indexes strings by falling frequency (ties by value); NULL and unseen values get
    the index of the most frequent value (0).  The fitted dictionary stays a DataFrame."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FrequencyEncoderModel:
        model = FrequencyEncoderModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols())
        model._dictionary = frequency_dictionary(dataset, self.getInputCols()).persist()
        return model


class FrequencyEncoderModel(Model, HasInputCols, HasOutputCols):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self._dictionary = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_frequency_dictionary(dataset, self._dictionary, self.getInputCols(), self.getOutputCols(),
                                          "double")


class FeaturesThenModel(Estimator):
    """A feature pipeline followed by one estimator, for tuning; grid parameters belong to the estimator only.

    An estimator reads its rows several times, so labels and vectors are made once and kept while it is fitted.
    """

    def __init__(self, features: Pipeline, estimator):
        super().__init__()
        self.features = features
        self.estimator = estimator

    def copy(self, extra=None):
        return FeaturesThenModel(self.features.copy(), self.estimator.copy(extra or {}))

    def vectors(self, fitted: PipelineModel, dataset: DataFrame) -> DataFrame:
        """What the estimator reads of ``dataset``, kept until it is unpersisted.

        Every pass of a fit starts a task per part, so the rows are in no more parts than their size and the executors call for.
        """
        size = 8 * dataset.count() * len(fitted.stages[-1].getInputCols())
        parts = max(math.ceil(size / TASK_BYTES), dataset.sparkSession.sparkContext.defaultParallelism)
        return fitted.transform(dataset).select(self.estimator.getLabelCol(), self.estimator.getFeaturesCol()).coalesce(parts).persist()

    def _fit(self, dataset: DataFrame):
        fitted = self.features.fit(dataset)
        rows = self.vectors(fitted, dataset)
        model = PipelineModel([fitted, self.estimator.fit(rows)])
        rows.unpersist()
        return model

    def scores(self, train: DataFrame, held_out: DataFrame, grid: Sequence[dict], evaluator, threads: int) -> list[float]:
        """The metric on ``held_out`` of a fit on ``train`` per grid point; the feature stages are fitted and run once for all."""
        fitted = self.features.fit(train)
        seen, unseen = (self.vectors(fitted, rows) for rows in (train, held_out))
        unseen.count(), seen.count()  # else fits that start together would each make the vectors

        def score(params: dict) -> float:
            return evaluator.evaluate(self.estimator.fit(seen, params).transform(unseen))

        with ThreadPoolExecutor(threads) as pool:
            out = list(pool.map(inheritable_thread_target(train.sparkSession)(score), grid))
        seen.unpersist(), unseen.unpersist()
        return out


# ---------------------------------------------------------------- sparse features

HASHED_SIZE = 1 << 14


def with_missing_marked(df: DataFrame, numeric: Sequence[str], strings: Sequence[str]) -> DataFrame:
    """Numbers as doubles with ``<c>_missing`` beside them, and missing strings as a value of their own."""
    exprs = {c: present_value(df, c).cast("double") for c in numeric}
    exprs |= {f"{c}_missing": missing(df, c).cast("string") for c in numeric}
    return df.withColumns(exprs | {c: F.coalesce(col(c), F.lit("")) for c in strings})


def hashed_features(numeric: Sequence[str], strings: Sequence[str], size: int = HASHED_SIZE) -> Pipeline:
    """One sparse vector of numbers and string values, for rows of ``with_missing_marked``.

    Every value of a string column gets a place by its hash, so no dictionary is fitted or sent around, and a value
    that was never seen in training weighs nothing.  Missing numbers take the mean of the training rows.
    """
    filled = [f"{c}_filled" for c in numeric]
    return Pipeline(stages=[
        Imputer(inputCols=list(numeric), outputCols=filled, strategy="mean"),
        FeatureHasher(inputCols=[*filled, *[f"{c}_missing" for c in numeric], *strings], outputCol="features", numFeatures=size)])


# ---------------------------------------------------------------- random features

def rbf_feature_params(d: int, gamma: float, n_components: int, seed: int = 42):
    """Random Fourier feature parameters for the RBF kernel exp(-gamma |x - y|^2)
    (Rahimi and Recht, 2007): W ~ N(0, 2 gamma), b ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
    return w, b


def rbf_features(df: DataFrame, cols: Sequence[str], w: np.ndarray, b: np.ndarray,
                 out: str = "features") -> DataFrame:
    """Adds vector column ``out`` = ``sqrt(2/D) cos(W x + b)``.

    The projection runs in NumPy on Arrow batches (one matrix product per batch),
    which keeps the plan small however many components there are.
    """
    from pyspark.ml.functions import array_to_vector

    scale = math.sqrt(2.0 / len(b))
    w_t = np.ascontiguousarray(w.T)

    @F.pandas_udf(ArrayType(DoubleType()))
    def project(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=0.0) for c in columns])
        z = scale * np.cos(x @ w_t + b)
        return pd.Series(list(z))

    return df.withColumn(out, array_to_vector(project(*[col(c).cast("double") for c in cols])))


#: Bytes of feature vectors that one task holds.
TASK_BYTES = 64 << 20


def spread_for_vectors(df: DataFrame, rows: int, size: int, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``df`` dealt out so that vectors of ``size`` doubles for its ``rows`` take about ``task_bytes`` in each task.

    Narrow rows are read in large portions, which wide vectors made of them would multiply.  Rows whose vectors fit
    one task stay where they are.
    """
    tasks = math.ceil(rows * size * 8 / task_bytes)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else df


def overall_variance(df: DataFrame, cols: Sequence[str]) -> float:
    """Variance of all feature values pooled (population), as gamma='scale' uses."""
    aggs = []
    for c in cols:
        v = col(c).cast("double")
        aggs += [F.count(v), F.sum(v), F.sum(v * v)]
    row = df.agg(*aggs).first()
    n = s = ss = 0.0
    for i in range(len(cols)):
        n += row[3 * i] or 0
        s += row[3 * i + 1] or 0.0
        ss += row[3 * i + 2] or 0.0
    if n == 0:
        return 0.0
    mean = s / n
    return max(ss / n - mean * mean, 0.0)


# --------------------------------------------------------------------- estimators

def assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Packs feature columns into a vector (the label is never passed in)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def imputed_features(cols: Sequence[str]) -> Pipeline:
    """Mean-fill missing features (fitted on the training rows) and assemble them."""
    filled = [f"__imp_{c}" for c in cols]
    return Pipeline(stages=[Imputer(inputCols=list(cols), outputCols=filled, strategy="mean"), assembler(filled)])


def tunable(cols: Sequence[str], classifier, label: str) -> FeaturesThenModel:
    """``imputed_features`` then ``classifier``, fitted once per fold when tuned."""
    classifier.setLabelCol(label).setFeaturesCol("features")
    return FeaturesThenModel(imputed_features(cols), classifier)


def imputed_pipeline(cols: Sequence[str], classifier, label: str) -> Pipeline:
    """Mean-fill missing features (fitted on the training rows), assemble, classify."""
    filled = [f"__imp_{c}" for c in cols]
    imputer = Imputer(inputCols=list(cols), outputCols=filled, strategy="mean")
    classifier.setLabelCol(label).setFeaturesCol("features")
    return Pipeline(stages=[imputer, assembler(filled), classifier])


def cast_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[col(c).cast("double").alias(c) if c in cols else col(c) for c in df.columns])


def family(name: str, seed: int = 42):
    """Default-setting classifiers by family name."""
    if name == "logistic":
        return LogisticRegression()
    if name == "tree":
        return DecisionTreeClassifier(seed=seed)
    if name == "forest":
        return RandomForestClassifier(seed=seed)
    if name == "linear_svm":
        return LinearSVC(maxIter=100)
    raise ValueError(name)


def deep_forest(seed: int = 42) -> RandomForestClassifier:
    """A random forest for many deep trees on large tables; the trees are those of the default settings.

    Every row keeps its place in each tree, so that a further level is one step instead of a walk from the root.
    Places are kept like cached rows and never written to the checkpoint folder.
    """
    return RandomForestClassifier(seed=seed, cacheNodeIds=True, checkpointInterval=-1)


# ------------------------------------------------------------------------ metrics

def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of correct predictions."""
    return predictions.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double"))
                                 .cast("double"))).first()[0]


def confusion_matrix(predictions: DataFrame, classes: Sequence, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts by actual and predicted class, every cell present (zeros included)."""
    spark = predictions.sparkSession
    counts = predictions.groupBy(F.col(label).cast("int").alias("actual"),
                                 F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(int(a), int(p)) for a in classes for p in classes],
                                  "actual int, predicted int")
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def classification_report(predictions: DataFrame, classes: Sequence, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class tp, fp, fn, precision, recall, F1, support; then macro and weighted means.

    A 0/0 ratio is 0.  ``accuracy`` repeats on every row.
    """
    cm = confusion_matrix(predictions, classes, label, prediction)
    agg = []
    for c in classes:
        agg += [F.sum(F.when((F.col("actual") == c) & (F.col("predicted") == c), F.col("n"))).alias(f"tp{c}"),
                F.sum(F.when((F.col("actual") != c) & (F.col("predicted") == c), F.col("n"))).alias(f"fp{c}"),
                F.sum(F.when((F.col("actual") == c) & (F.col("predicted") != c), F.col("n"))).alias(f"fn{c}")]
    agg += [F.sum("n").alias("total"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("correct")]
    one = cm.agg(*agg)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = []
    for c in classes:
        tp, fp, fn = [F.coalesce(F.col(f"{x}{c}"), F.lit(0)).cast("long") for x in ("tp", "fp", "fn")]
        prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = ratio(2 * prec * rec, prec + rec)
        rows.append(F.struct(F.lit(str(c)).alias("label"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                             prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
                             (tp + fn).alias("support")))
    per = one.select(F.explode(F.array(*rows)).alias("r"), "total", "correct").select(
        "r.*", (F.col("correct") / F.col("total")).alias("accuracy"), "total")
    avg = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("s"), F.first("accuracy").alias("acc"))
    null = F.lit(None).cast("long")
    macro = avg.select(F.lit("macro avg").alias("label"), null.alias("tp"), null.alias("fp"), null.alias("fn"),
                       F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("s").alias("support"), F.col("acc").alias("accuracy"))
    weighted = avg.select(F.lit("weighted avg").alias("label"), null.alias("tp"), null.alias("fp"),
                          null.alias("fn"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                          F.col("wf").alias("f1"), F.col("s").alias("support"), F.col("acc").alias("accuracy"))
    return per.drop("total").unionByName(macro).unionByName(weighted)


def errors_by_group(predictions: DataFrame, by: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group, NULL being one: rows, shares with label 1 and with prediction 1, accuracy, and recall of label 1."""
    actual, predicted = (F.col(c).cast("double") for c in (label, prediction))
    right = (actual == predicted).cast("double")
    return predictions.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(actual).alias("actual_share"), F.avg(predicted).alias("predicted_share"),
        F.avg(right).alias("accuracy"), F.avg(F.when(actual == 1, predicted)).alias("recall"))


def roc_auc_exact(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney): P(score of a positive > score of a negative), ties 1/2.

    Counts per distinct score and a distributed running total of negatives below
    each score; no binning.
    """
    per = df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"))
    rt = running_total(per, ["s"], "neg", (), "_cneg")
    part = (F.col("pos").cast("double") * ((F.col("_cneg") - F.col("neg")).cast("double")
                                           + F.lit(0.5) * F.col("neg").cast("double")))
    agg = rt.agg(F.sum(part).alias("u"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def binary_auc(predictions: DataFrame, label: str) -> float:
    """Exact area under ROC from the probability of class 1 (``numBins=0`` sorts fully)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(predictions)


# ---------------------------------------------------------------------- selection

def tune(estimator, grid, train: DataFrame, evaluator, fold_col: str | None = None, folds: int = 3,
         seed: int = 42, parallelism: int | None = None):
    """Grid search with k-fold cross-validation; returns the refitted best model and
    one row per grid point (mean and std of the fold metric).

    Grid points of a fold are fitted concurrently (up to 8 at a time by default); each
    fit is itself a distributed MLlib job.
    """
    threads = parallelism or max(1, min(len(grid), 8))
    if isinstance(estimator, FeaturesThenModel):
        fold = F.col(fold_col) if fold_col else F.floor(F.col("_draw") * folds)
        drawn = train if fold_col else train.withColumn("_draw", F.rand(seed))
        metrics = np.array([estimator.scores(drawn.where(fold != k).drop("_draw"), drawn.where(fold == k).drop("_draw"), grid, evaluator, threads)
                            for k in range(folds)])
        means = metrics.mean(axis=0)
        best = int(means.argmax() if evaluator.isLargerBetter() else means.argmin())
        return estimator.fit(train, grid[best]), means.tolist(), metrics.std(axis=0).tolist()
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=threads)
    if fold_col:
        cv = cv.setFoldCol(fold_col)
    model = cv.fit(train)
    return model, list(model.avgMetrics), list(model.stdMetrics)


def select_best(scores: Sequence[tuple[str, float]]) -> str:
    """Name with the best score; the first listed wins a tie."""
    best, best_v = None, None
    for name, v in scores:
        if v is not None and (best_v is None or v > best_v):
            best, best_v = name, v
    return best


def promote(champion: float, challengers: Sequence[tuple[str, float]], tol: float = 0.01,
            champion_name: str = "base", tie_winner: str | None = None) -> str:
    """Keeps the champion if the best challenger is worse by more than ``tol``;
    otherwise the best challenger, ``tie_winner`` taking a tie between challengers."""
    best_v = max(v for _, v in challengers)
    if best_v - champion < -tol:
        return champion_name
    tied = [n for n, v in challengers if v == best_v]
    if tie_winner in tied:
        return tie_winner
    return tied[0]


def noise_trials(df: DataFrame, cols: Sequence[str], std: float, trials: int, key: Column,
                 seed: int = 42, purpose: str = "noise") -> DataFrame:
    """``trials`` noisy copies of ``df``: each listed cell gets independent N(0, std) noise.

    The copies are made with ``explode(sequence(1, trials))``; the trial number is
    part of every draw's key.
    """
    rep = df.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    return rep.select(*[(col(c) + F.lit(std) * keyed_normal(seed, f"{purpose}:{c}", key, F.col("trial"))).alias(c)
                        if c in cols else col(c) for c in rep.columns])


__all__ = [
    "FrequencyEncoder", "PairwiseProduct", "SquareFeatures", "accuracy", "assembler", "binary_auc",
    "cast_features", "classification_report", "confusion_matrix", "family", "imputed_pipeline",
    "noise_trials", "overall_variance", "pairwise_products", "promote", "rbf_feature_params",
    "rbf_features", "roc_auc_exact", "select_best", "tune",
]


def fits_so_far(rows: DataFrame, inputs: Sequence[str], label: str, usable_from: str, times: Sequence[int]) -> list[tuple]:
    """``(time, training rows, weights)`` of a least-squares fit per time, on all rows usable by then.

    ``weights`` has the constant first, and is None without training rows.  One aggregation gathers the sums of products
    for all times, with one row per value of ``usable_from``; the fits themselves solve systems as large as ``inputs``.
    """
    terms = [F.lit(1.0), *[col(c) for c in inputs], col(label)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy(usable_from).agg(F.count(F.lit(1)), *[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect()
    fits = []
    for time in sorted(times):
        usable = [r for r in sums if r[0] <= time]
        products = np.zeros((len(terms), len(terms)))
        for k, (i, j) in enumerate(pairs):
            products[i, j] = products[j, i] = sum(r[k + 2] for r in usable)
        scale = np.sqrt(np.diag(products))[:-1]
        scale[scale == 0] = 1.0
        weights = np.linalg.lstsq(products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale, rcond=1e-12)[0] / scale
        fits.append((time, sum(r[1] for r in usable), weights.tolist() if usable else None))
    return fits


def log_odds(rows: DataFrame, terms: Sequence[str], label: str, weight: str) -> list[tuple[float, float]]:
    """``(coefficient, standard error)`` of the constant and of each term, by maximum likelihood without penalty."""
    model = GeneralizedLinearRegression(family="binomial", labelCol=label, weightCol=weight, maxIter=50, tol=1e-10).fit(
        VectorAssembler(inputCols=list(terms), outputCol="features").transform(rows))
    errors = model.summary.coefficientStandardErrors  # the constant's comes last
    return list(zip([model.intercept, *model.coefficients.toArray().tolist()], [errors[-1], *errors[:-1]]))
