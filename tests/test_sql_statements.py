"""Each job with a DuckDB statement of its result must return the same rows.

Run over the small tables and over the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_frame
from tablewright.plans import cars, census, clinical, flights, passengers, text, wine
from tablewright.streaming import flights as flight_stream

CASES = [
    (flights, "worst_routes"), (flights, "route_period_delays"), (flights, "hub_skew_report"),
    (flights, "mean_delay_by_carrier_month"), (flights, "time_features"), (flights, "delay_log_features"),
    (flights, "null_counts"), (flights, "missing_share"), (flights, "column_profile"),
    (flights, "value_counts"), (flights, "distinct_counts"), (flights, "delay_histogram"),
    (flights, "delay_box_stats"), (flights, "delay_distance_trend"), (flights, "delay_pair_density"),
    (flights, "departure_congestion"), (flights, "month_restatements"), (clinical, "double_entries"),
    (flights, "delay_iqr_repaired_means"), (flights, "sample_exact_n"), (flights, "records_ingest"),
    (flight_stream, "daily_delays"), (flight_stream, "dedupe_sink"),
    (clinical, "drop_sparse_columns"), (clinical, "modes"), (clinical, "column_stats"), (clinical, "describe"),
    (clinical, "qq_points"), (clinical, "random_flag"), (clinical, "bernoulli_smoking"),
    (clinical, "any_history"), (clinical, "range_repair"), (clinical, "age_bins"),
    (clinical, "drop_trailing_records"), (clinical, "stratified_split_job"), (clinical, "clean_and_profile"),
    (clinical, "training_features"), (clinical, "rule_classification_report"), (clinical, "score_roc_auc"),
    (census, "capital_gain_by_status"), (census, "label_encode"), (census, "prepare_and_enrich"),
    (census, "null_counts"), (clinical, "box_stats"), (wine, "clean_summary"), (passengers, "random_split_job"), (passengers, "frequency_encode"),
    (wine, "clean_stage"), (wine, "exact_split_job"), (wine, "minmax_scale"), (wine, "pairwise_max_job"),
    (text, "word_count"), (flights, "missed_connections"), (census, "population_estimates"), (cars, "price_check"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[-1]}.{n}" for m, n in CASES])
@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_matches_sql_statement(spark, request, folder, module, name):
    tables = request.getfixturevalue(folder)
    sql = getattr(module, name.upper() + "_SQL")
    got = getattr(module, name)(spark, tables).toPandas()
    assert_same_rows(got, duckdb_frame(tables, sql))
