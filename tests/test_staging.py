"""Staged tables keep earlier versions readable, and the repaired exams keep what is valid."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans import clinical, flights, wine
from tablewright.session import read_table
from tablewright.sources.tables import materialize, save_table


def test_steps_read_what_was_staged_and_may_replace_it(spark):
    first = save_table(spark.range(5), "staged_numbers")
    save_table(spark.range(3), "staged_spent")
    out = materialize(spark, lambda a, b: {"staged_numbers": a.join(b, "id", "left_anti")}, ["staged_numbers", "staged_spent"], drop=["staged_spent"])
    assert [r.id for r in out["staged_numbers"].orderBy("id").collect()] == [3, 4] == [r.id for r in spark.table("staged_numbers").orderBy("id").collect()]
    assert first.count() == 5 and not spark.catalog.tableExists("staged_spent")


def test_a_second_run_leaves_the_first_result(spark, tables_small, tables_odd):
    for job in (wine.clean_stage, flights.records_ingest):
        first = job(spark, tables_small)
        n = first.count()
        assert job(spark, tables_odd).count() != n
        assert first.count() == n


def test_repaired_exams_keep_low_pressures(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        everyone = read_table(spark, tables, "heart_exams")
        means = everyone.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("trestbps", "oldpeak")]).first()
        both = clinical.impute_and_repair(spark, tables).select("record_no", F.col("trestbps").alias("bp"), F.col("oldpeak").alias("st")).join(everyone, "record_no").collect()
        assert any(r.bp < 100 for r in both)
        for r in both:
            assert r.bp == r.trestbps or (r.trestbps is None or r.trestbps != r.trestbps) and abs(r.bp - means.trestbps) < 1e-9
            assert r.st == r.oldpeak or not (r.oldpeak is not None and 0 <= r.oldpeak <= 4) and abs(r.st - means.oldpeak) < 1e-9
