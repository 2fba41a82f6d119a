"""Classifiers on held-out rows: sizes, and better than the larger class."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablewright.plans import census, passengers
from tablewright.session import read_table


def test_income_by_status(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        people = census.trim_strings(read_table(spark, tables, "census_people"))
        labelled = people.where(census.income_label(F.col("income")).isNotNull())
        n = labelled.count()
        got = census.income_by_status(spark, tables).collect()
        tested = sum(r.test_rows for r in got)
        assert abs(tested - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
        assert {r.marital_status for r in got} <= {r[0] for r in labelled.select("marital_status").distinct().collect()}
        assert len({r.marital_status for r in got}) == len(got)
        assert all(0 <= s <= 1 for r in got for s in (r.actual_share, r.predicted_share, r.accuracy))
        assert all((r.recall is None) == (r.actual_share == 0) for r in got)
        share = sum(r.actual_share * r.test_rows for r in got) / tested
        assert tested < 500 or sum(r.accuracy * r.test_rows for r in got) / tested >= 0.1 + max(share, 1 - share)


def test_passenger_models(spark, tables_mid):
    got = passengers.auto_model_metrics(spark, tables_mid).collect()
    assert [r.model for r in got] == ["logistic", "forest"]
    test = passengers._prepared(spark, tables_mid, 7576).where("split = 'test'").agg(F.count("*"), F.avg("label")).first()
    for r in got:
        assert r.train_rows + r.test_rows == read_table(spark, tables_mid, "passengers").count() and r.test_rows == test[0]
        assert r.test_rows < 200 or (r.test_auc >= 0.7 and r.test_accuracy >= max(test[1], 1 - test[1]))
