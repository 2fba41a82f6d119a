"""Passenger survival jobs over ``passengers``: schema-driven roles, frequency
encoding, a reproducible split and automatically built, tuned models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import columns_of_kind
from tablewright.operators import models as M
from tablewright.operators.sampling import random_split
from tablewright.session import read_table

LABEL = "Survived"
IDS = ["PassengerId", "Name"]
ENCODED = ["Sex", "Ticket", "Cabin", "Embarked"]


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def column_roles(df: DataFrame, label: str = LABEL, ids=tuple(IDS)) -> list[tuple[str, str, str]]:
    """``(column, kind, role)`` from the schema: numeric or string; label, id or feature."""
    numeric = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)
    out = []
    for f in df.schema.fields:
        kind = "numeric" if isinstance(f.dataType, numeric) else ("string" if isinstance(f.dataType, T.StringType)
                                                                 else f.dataType.simpleString())
        role = "label" if f.name == label else ("id" if f.name in ids else "feature")
        out.append((f.name, kind, role))
    return out


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's kind (numeric or string) and role (label, id or feature)."""
    roles = column_roles(passengers(spark, tables_dir))
    return spark.createDataFrame(roles, "column_name string, kind string, role string")


def frequency_encode_frame(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """``<c>_index``: position by falling frequency, ties by value; NULL gets 0."""
    dictionary = M.frequency_dictionary(df, cols).persist()
    out = M.apply_frequency_dictionary(df.select(key, *cols), dictionary, cols, [f"{c}_index" for c in cols])
    return out.select(key, *[f"{c}_index" for c in cols])


def frequency_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency indexes of Sex, Ticket, Cabin and Embarked per passenger."""
    return frequency_encode_frame(passengers(spark, tables_dir), ENCODED, "PassengerId")


FREQUENCY_ENCODE_SQL = "SELECT PassengerId, " + ", ".join(
    f"CAST(coalesce((SELECT r FROM (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS r "
    f"FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}) WHERE v = p.{c}), 0) AS INTEGER) AS {c}_index"
    for c in ENCODED) + " FROM passengers p"


def random_split_job(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each passenger to 'test' with probability 0.2, reproducibly under any partitioning."""
    df = passengers(spark, tables_dir)
    return random_split(df, test_fraction, F.col("PassengerId"), seed, "split").select("PassengerId", "split")


RANDOM_SPLIT_JOB_SQL = """
SELECT PassengerId,
       CASE WHEN ('0x' || substr(md5('42:split:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM passengers
"""


def auto_features(df: DataFrame, label: str, ids) -> tuple[Pipeline, list[str]]:
    """The feature stages of ``auto_pipeline`` ending in the assembled vector."""
    numeric = [c for c in columns_of_kind(df, "numeric") if c != label and c not in ids]
    strings = [c for c in columns_of_kind(df, "string") if c != label and c not in ids]
    filled = [f"{c}_f" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=filled, strategy="mean")]
    enc_out = [f"{c}_index" for c in strings]
    if strings:
        stages.append(M.FrequencyEncoder(inputCols=strings, outputCols=enc_out))
    products = M.PairwiseProduct(inputCols=filled, includeSelf=False)
    squares = M.SquareFeatures(inputCols=filled)
    stages += [products, squares]
    feats = filled + enc_out + products.outputNames() + squares.outputNames()
    stages.append(M.assembler(feats))
    return Pipeline(stages=stages), feats


def auto_pipeline(df: DataFrame, label: str, ids, classifier) -> Pipeline:
    """``auto_features`` and a classifier, every stage fitted on the rows given to ``fit``."""
    features, _ = auto_features(df, label, ids)
    return Pipeline(stages=[*features.getStages(), classifier.setLabelCol("label").setFeaturesCol("features")])


def _prepared(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    df = passengers(spark, tables_dir)
    numeric = [c for c in columns_of_kind(df, "numeric") if c != LABEL and c not in IDS]
    df = M.cast_features(df, numeric).withColumn("label", F.col(LABEL).cast("double"))
    return random_split(df, 0.2, F.col("PassengerId"), seed, "split")


def tuned_forest(spark: SparkSession, tables_dir: str, seed: int = 7576) -> DataFrame:
    """Random forest over automatic features, tuned by 3-fold cross-validated ROC AUC over
    depth 2..10 and 10..30 trees, refitted and scored on the test split."""
    data = _prepared(spark, tables_dir, seed).persist()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    rf = RandomForestClassifier(seed=seed, labelCol="label", featuresCol="features")
    features, _ = auto_features(data.drop("split", "label"), LABEL, IDS)
    pipe = M.FeaturesThenModel(features, rf)
    grid = (ParamGridBuilder().addGrid(rf.maxDepth, [2, 4, 6, 8, 10])
            .addGrid(rf.numTrees, [10, 20, 30]).build())
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    model, means, _ = M.tune(pipe, grid, train, ev, folds=3, seed=seed)
    best = grid[max(range(len(means)), key=lambda i: (means[i], -i))]
    auc = ev.evaluate(model.transform(test))
    counts = data.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    row = (int(n.get("train", 0)), int(n.get("test", 0)), int(best[rf.maxDepth]), int(best[rf.numTrees]), float(auc))
    data.unpersist()
    return spark.createDataFrame([row], "train_rows long, test_rows long, max_depth int, num_trees int, test_auc double")


def auto_model(spark: SparkSession, tables_dir: str, seed: int = 7576) -> DataFrame:
    """Default-setting models on the automatic features: test ROC AUC and accuracy of
    logistic regression and a random forest, with the feature count."""
    data = _prepared(spark, tables_dir, seed).persist()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    rows = []
    for name, clf in (("logistic", LogisticRegression()), ("forest", RandomForestClassifier(seed=seed))):
        pipe = auto_pipeline(data.drop("split", "label"), LABEL, IDS, clf)
        model = pipe.fit(train)
        pred = model.transform(test)
        n_features = len(model.stages[-2].getInputCols())
        rows.append((name, float(M.binary_auc(pred, "label")), float(M.accuracy(pred)), n_features))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, test_auc double, test_accuracy double, n_features int")


def auto_model_metrics(spark: SparkSession, tables_dir: str, seed: int = 7576) -> DataFrame:
    """``auto_model`` with the sizes of the split that both models share."""
    sides = _prepared(spark, tables_dir, seed).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")).first()
    return auto_model(spark, tables_dir, seed).select(
        "model", *[F.lit(n).cast("long").alias(name) for name, n in sides.asDict().items()], "test_auc", "test_accuracy")
