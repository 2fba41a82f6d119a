"""Model jobs checked by their laws: sizes, label never a feature, quality floors."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tablewright.operators import models as M
from tablewright.plans import clinical, passengers, wine


def _majority(spark, tables):
    counts = [r["count"] for r in clinical.exams(spark, tables).where(F.col("target").isNotNull())
              .groupBy("target").count().collect()]
    return max(counts) / sum(counts)


def test_two_branch_training_laws(spark, tables_mid):
    out = clinical.two_branch_training(spark, tables_mid).collect()
    n = clinical.exams(spark, tables_mid).where(F.col("target").isNotNull()).count()
    major = _majority(spark, tables_mid)
    assert {r.model for r in out} == {"linear_svm", "rbf_svm", "logistic"}
    for r in out:
        assert 0.08 * n <= r.test_rows <= 0.12 * n
        assert r.test_accuracy >= major - 0.1


def test_rbf_exact_holdout(spark, tables_mid):
    r = clinical.rbf_svm_approx(spark, tables_mid).first()
    n = clinical.exams(spark, tables_mid).where(F.col("target").isNotNull()).count()
    assert r.test_rows == math.ceil(0.1 * n - 1e-9)
    assert r.n_components >= 100


def test_training_features_exclude_label():
    table_cols = clinical.TRAINING_COLUMNS
    assert "target" in table_cols
    assert "target" not in [c for c in table_cols if c not in ("record_no", "target")]


def test_model_family_comparison_laws(spark, tables_mid):
    rows = clinical.model_family_comparison(spark, tables_mid).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r)
    assert set(by_model) == {"logistic", "tree", "forest"}
    assert sum(1 for cells in by_model.values() if cells[0].best) == 1
    for cells in by_model.values():
        total = sum(c.n for c in cells)
        diag = sum(c.n for c in cells if c.actual == c.predicted)
        assert cells[0].accuracy == pytest.approx(diag / total)


def test_wine_selection_and_noise(spark, tables_small):
    sel = wine.feature_set_selection(spark, tables_small).collect()
    assert sum(r.promoted for r in sel) == 1
    noise = wine.noise_robustness(spark, tables_small).first()
    assert noise.ci_low <= noise.noisy_mean <= noise.ci_high
    assert noise.noisy_mean < noise.clean_accuracy + 0.02
    assert noise.trials == 50


def test_auto_model_beats_chance(spark, tables_mid):
    rows = passengers.auto_model(spark, tables_mid).collect()
    assert all(r.test_auc > 0.6 for r in rows)


def test_model_family_accuracy_floor(spark, tables_mid):
    rows = clinical.model_family_comparison(spark, tables_mid).collect()
    test_total = {}
    ones = {}
    for r in rows:
        test_total[r.model] = test_total.get(r.model, 0) + r.n
        ones[r.model] = ones.get(r.model, 0) + (r.n if r.actual == 1 else 0)
    for r in rows:
        major = max(ones[r.model], test_total[r.model] - ones[r.model]) / test_total[r.model]
        assert r.accuracy >= major - 0.02


def test_wide_vectors_are_spread_over_tasks(spark):
    rows = spark.range(0, 20_000, 1, 1)
    # 20,000 vectors of 100 doubles take 16 MB.
    sizes = M.spread_for_vectors(rows, 20_000, 100, 1 << 20).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 20_000 and max(r["count"] for r in sizes) * 800 < 1.1 * (1 << 20)
    assert M.spread_for_vectors(rows, 1_000, 100, 1 << 20) is rows


def test_tuning_runs_the_features_once_per_fold(spark):
    class Counted(Transformer):
        runs = 0

        def _transform(self, dataset):
            Counted.runs += 1
            return dataset

    data = spark.range(0, 400, 1, 2).select(F.col("id").cast("double").alias("x"), (F.col("id") * 37 % 400 < F.col("id")).cast("double").alias("label")).persist()
    lr = LogisticRegression(maxIter=5)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    metric = BinaryClassificationEvaluator()
    _, means, stds = M.tune(M.FeaturesThenModel(Pipeline(stages=[Counted(), M.assembler(["x"])]), lr), grid, data, metric, folds=3, seed=1)
    # Each fold's training rows and held-out rows, and all rows for the last fit.  Pipelines also run a stage for those behind it while fitting.
    assert Counted.runs <= 3 * 3 + 2
    plain = CrossValidator(estimator=Pipeline(stages=[M.assembler(["x"]), lr]), estimatorParamMaps=grid, evaluator=metric, numFolds=3, seed=1).fit(data)
    assert means == pytest.approx(plain.avgMetrics, abs=1e-9) and stds == pytest.approx(plain.stdMetrics, abs=1e-9)


def test_exams_read_as_one_portion_are_spread(spark, monkeypatch):
    monkeypatch.setattr(M, "spread_for_vectors", partial(M.spread_for_vectors, task_bytes=1 << 10))
    values = [(F.col("id") % 5).cast("double").alias(c) for c in [*clinical.TRAINING_COLUMNS[1:], "smoke"]]
    table = clinical.build_training_features(spark.range(0, 400, 1, 1).select(F.col("id").alias("record_no"), *values))
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


def test_deep_forest_keeps_places_and_grows_the_same_trees(spark):
    rows = spark.range(0, 600, 1, 3).select(
        *[F.pmod(F.hash("id", F.lit(k)), F.lit(50)).cast("double").alias(f"x{k}") for k in range(4)]).withColumn(
        "label", (F.col("x0") * F.col("x1") > F.col("x2") * 20).cast("double"))
    data = M.assembler(["x0", "x1", "x2", "x3"]).transform(rows).persist()
    grown = []
    for forest in (M.deep_forest(7), RandomForestClassifier(seed=7)):
        model = forest.setNumTrees(8).setMaxDepth(8).fit(data)
        grown.append([tree.toDebugString.split("\n", 1)[1] for tree in model.trees])
    data.unpersist()
    assert M.deep_forest(7).getCacheNodeIds()
    assert grown[0] == grown[1]
