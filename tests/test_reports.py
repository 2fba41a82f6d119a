"""The exploration report covers every section for both periods, from whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans import flights


def test_exploration_sections(spark, tables_small):
    report = flights.delay_exploration(spark, tables_small).toPandas()
    want = {"shape", "profile_mean", "weekday_count", "dep_delay_histogram", "arr_delay_median", "trend",
            "speed", "clock", "pair", "route_flights", "lowess"}
    for period in (1, 7):
        got = set(report[report.period == period]["section"])
        assert want <= got, want - got
    rows = flights.flights(spark, tables_small).where(F.col("Month") == 1).count()
    assert report[(report.period == 1) & (report.section == "shape")]["value"].iloc[0] == rows
    weekdays = report[(report.period == 1) & (report.section == "weekday_count")]["value"].sum()
    assert weekdays == rows
