"""tablewright: messy tables to evaluated classifiers, as Spark DataFrame jobs.

The package is organised by what a data team reaches for:

* ``sources``   – readers and writers (CSV, JSON Lines, XML, Parquet, text, JDBC,
  catalog staging tables).
* ``functions`` – column expressions (missing-value tests, half-even rounding, clock
  times, keyed uniform draws, the inverse normal CDF, ...).
* ``operators`` – DataFrame -> DataFrame building blocks: distributed ranking and
  exact quantiles, cleaning and imputation, profiling, sampling and splits,
  feature derivation, HTML extraction and model training/evaluation.
* ``plans``     – end-to-end jobs per data domain (flights, clinical exams, census,
  used cars, wine, passengers, text, stored web pages).  Each job takes a
  ``SparkSession`` and the folder holding the input tables.
* ``streaming`` – Structured Streaming jobs over arriving flight records.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
