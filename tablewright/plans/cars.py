"""Used-car listings: an ETL of CSV, JSON Lines and XML files into one typed, deduplicated
Parquet staging table, and a check of prices against those of comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import round_even
from tablewright.operators.clean import dedupe_first
from tablewright.operators.ranking import running_total, with_group_values
from tablewright.session import read_table
from tablewright.sources.files import read_folder, write_parquet

# One declared schema for every source format (model numbers such as '007' stay strings).
LISTING_SCHEMA = T.StructType([
    T.StructField("car_model", T.StringType()), T.StructField("year_of_manufacture", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("fuel", T.StringType()),
    T.StructField("src_format", T.StringType()), T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])
COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
FORMATS = ("csv", "json", "xml")


def first_listing_per_model(listings: DataFrame) -> DataFrame:
    """Prices rounded half-even to cents; the first listing per model kept, first by
    format (csv, json, xml), then file name, then line.  A NULL model is one group."""
    rank = F.when(F.col("src_format") == "csv", 0).when(F.col("src_format") == "json", 1).when(
        F.col("src_format") == "xml", 2).otherwise(3)
    rounded = listings.withColumn("price", round_even(F.col("price"), 2))
    kept = dedupe_first(rounded.select(*COLUMNS, rank.alias("_rank")), ["car_model"],
                        [F.col("_rank"), F.col("src_file"), F.col("line_no")])
    return kept.select(*COLUMNS)


def ingest_listings(spark: SparkSession, source_dir: str, staging_dir: str) -> DataFrame:
    """Reads every listing file under ``source_dir`` with the declared schema, keeps the
    first listing per model, writes the staging Parquet (overwriting, so a rerun after a
    stop gives the same files) and returns the staged table as read back."""
    listings = read_folder(spark, source_dir, LISTING_SCHEMA, "row", FORMATS)
    write_parquet(first_listing_per_model(listings), staging_dir)
    return spark.read.schema(LISTING_SCHEMA).parquet(staging_dir)


FIRST_LISTING_PER_MODEL_SQL = """
SELECT car_model, year_of_manufacture, round_even(price * 100, 0) / 100 AS price, fuel, src_format, src_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY car_model ORDER BY
              CASE src_format WHEN 'csv' THEN 0 WHEN 'json' THEN 1 WHEN 'xml' THEN 2 ELSE 3 END, src_file, line_no) AS rn
      FROM car_listings)
WHERE rn = 1
"""


def price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's price against the median of comparable ones: the same model, built at most a year apart.

    Listings are never paired.  For each model and year, the three prices in the middle of all comparable ones are found by
    running counts; which of them give the median without the listing itself follows from where its own price lies.
    """
    price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    listings = read_table(spark, tables_dir, "car_listings").select(
        "src_file", "line_no", F.trim("car_model").alias("model"), F.col("year_of_manufacture").alias("year"), price.alias("price"))
    counts = listings.where("model is not null and year is not null and price is not null").groupBy("model", "year", "price").agg(F.count(F.lit(1)).alias("n"))
    near = counts.withColumn("year", F.explode(F.array(*[F.col("year") + k for k in (-1, 0, 1)]))).groupBy("model", "year", "price").agg(F.sum("n").alias("n"))
    ordered = running_total(near, ["price"], "n", ["model", "year"], "up_to")
    totals = ordered.groupBy("model", "year").agg(F.max("up_to").alias("total"))
    middle = F.floor(F.col("total") / 2)
    around = with_group_values(ordered, totals, ["model", "year"]).groupBy("model", "year").agg(
        F.first("total").alias("total"), *[F.max(F.when((F.col("up_to") - F.col("n") < middle + k) & (middle + k <= F.col("up_to")), F.col("price"))).alias(f"p{k}")
                                           for k in range(3)])
    both = with_group_values(listings, around, ["model", "year"], "left")
    own, even = F.col("price").isNotNull(), F.col("total") % 2 == 0
    # Without the listing itself, all prices behind its own move up by one place.
    low, high = (F.when(F.col("price") <= F.col(f"p{k}"), F.col(f"p{k + 1}")).otherwise(F.col(f"p{k}")) for k in range(2))
    median = F.when(own & even, low).when(own, low / 2 + high / 2).when(even, F.col("p0") / 2 + F.col("p1") / 2).otherwise(F.col("p1"))
    others = F.coalesce(F.col("total") - own.cast("long"), F.lit(0))
    out = both.select("src_file", "line_no", "price", others.alias("comparables"), F.when(others > 0, median).alias("median_price"))
    return out.withColumn("price_ratio", F.col("price") / F.col("median_price")).drop("price")


PRICE_CHECK_SQL = """
WITH l AS (SELECT src_file, line_no, trim(car_model) AS model, year_of_manufacture AS year,
                  CASE WHEN isfinite(price) AND price > 0 THEN price END AS price
           FROM car_listings)
SELECT a.src_file, a.line_no, count(b.price) AS comparables, median(b.price) AS median_price, a.price / median(b.price) AS price_ratio
FROM l a LEFT JOIN l b ON a.model = b.model AND b.year BETWEEN a.year - 1 AND a.year + 1
                      AND (a.src_file <> b.src_file OR a.line_no <> b.line_no)
GROUP BY a.src_file, a.line_no, a.price
"""
