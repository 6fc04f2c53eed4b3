"""Landing queries: snapshots, weather run files, clustered and typed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.functions.numeric import double_to_money
from storecast.plans.series import LANDED_WEATHER_COLUMNS
from storecast.session import new_run_dir
from storecast.sinks import files
from storecast.sources.landed import read_landed

# The landed weather file the sink queries re-land, and the run time they use.
SOURCE_RUN_FILE = "all_weather_data_2025-01-15_06-00-00.parquet"
SINK_RUN_TIME = dt.datetime(2025, 3, 1, 6, 0, 0)


def one_run(spark: SparkSession, landing: str, file_name: str = SOURCE_RUN_FILE) -> DataFrame:
    return read_landed(spark, landing, "weather_daily").where(F.col("file_name") == file_name).drop("file_name")


def parquet_snapshot_sink_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Write customers to its fixed snapshot name and read the snapshot back."""
    stage = new_run_dir(spark, "sales_stage")
    path = files.write_snapshot(spark, read_landed(spark, landing, "customers"), stage, "customers")
    return spark.read.parquet(path)


def parquet_per_location_sink_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    run_dir = files.land_per_location(one_run(spark, landing), new_run_dir(spark, "weather_stage"), SINK_RUN_TIME)
    return files.landed_location_sets(spark, run_dir)


def parquet_combined_sink_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    path = files.land_combined(one_run(spark, landing), new_run_dir(spark, "weather_stage"), SINK_RUN_TIME)
    name = path.rsplit("/", 1)[-1]
    return spark.read.parquet(path).agg(F.lit(name).alias("file_name"), F.count("*").alias("rows"))


def csv_per_location_sink_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    rows = one_run(spark, landing)
    paths = files.land_csv_per_location(rows, new_run_dir(spark, "weather_stage"), SINK_RUN_TIME, LANDED_WEATHER_COLUMNS)
    schema = T.StructType([rows.schema[c] for c in LANDED_WEATHER_COLUMNS])
    return files.landed_csv_sets(spark, paths, schema)


def clustered_write_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    path = new_run_dir(spark, "sale_transactions_clustered")
    files.clustered_write(read_landed(spark, landing, "sale_transactions"), path, ["updated_at"])
    return files.file_ranges(spark, path, "updated_at")


# Typed products table of the warehouse, in managed column order.
PRODUCTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(38, 2)),
        T.StructField("cost", T.DecimalType(38, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
DEFAULTS_RUN_TIME = dt.datetime(2025, 3, 1)


def insert_products(rows: DataFrame, table_path: str, insert_time: dt.datetime) -> DataFrame:
    """Insert products, money rounded to cents; omitted times take the insert time."""
    supplied = rows.select(
        "product_id", "sku", "product_name", "category",
        double_to_money(F.col("price")).alias("price"),
        double_to_money(F.col("cost")).alias("cost"),
        *[c for c in ("created_at", "updated_at") if c in rows.columns],
    )
    now = F.lit(insert_time).cast("timestamp_ntz")
    return files.append_with_defaults(
        supplied, table_path, PRODUCTS_TABLE_SCHEMA, {"created_at": now, "updated_at": now}
    )


def column_defaults_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    path = new_run_dir(spark, "products_table")
    products = read_landed(spark, landing, "products").drop("created_at", "updated_at")
    insert_products(products, path, DEFAULTS_RUN_TIME)
    return spark.read.schema(PRODUCTS_TABLE_SCHEMA).parquet(path)


COLUMN_DEFAULTS_SQL = """
SELECT product_id, sku, product_name, category,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(38,2)) AS price, CAST(CAST(cost AS VARCHAR) AS DECIMAL(38,2)) AS cost,
       TIMESTAMP '2025-03-01 00:00:00' AS created_at, TIMESTAMP '2025-03-01 00:00:00' AS updated_at
FROM products"""
PARQUET_PER_LOCATION_SINK_SQL = """
SELECT location, location || '_weather_data_2025-03-01_06-00-00.parquet' AS file_name, count(*) AS rows
FROM weather_daily WHERE file_name = 'all_weather_data_2025-01-15_06-00-00.parquet' GROUP BY location"""
PARQUET_COMBINED_SINK_SQL = """
SELECT 'all_weather_data_2025-03-01_06-00-00.parquet' AS file_name, count(*) AS rows
FROM weather_daily WHERE file_name = 'all_weather_data_2025-01-15_06-00-00.parquet'"""
CSV_PER_LOCATION_SINK_SQL = """
SELECT location, location || '_weather_data_2025-03-01_06-00-00.csv' AS file_name, count(*) AS rows
FROM weather_daily WHERE file_name = 'all_weather_data_2025-01-15_06-00-00.parquet' GROUP BY location"""
PARQUET_SNAPSHOT_SINK_SQL = "SELECT * FROM customers"
