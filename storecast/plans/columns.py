"""Column-level views over landed tables.

Small projections that show one conversion at a time over whole tables: epoch
conversions, integer coercion, fingerprints, audit stamps, file-name stamps,
text export of timestamps and previews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.hashing import record_hash
from storecast.functions.time import epoch_nanos_to_ntz, run_stamp, timestamp_text
from storecast.plans import duckdb_sql as R
from storecast.plans.raw import raw_customers, raw_inventory, raw_sales_transactions
from storecast.plans.weather import epoch_seconds_report, landed_weather, weather_code_as_integer
from storecast.sources.external import external_scan, external_table
from storecast.sources.landed import read_landed
from storecast.tables import CUSTOMERS, Column

# Name stems of the landing files a weather run writes.
COMBINED_STEM = "all_weather_data_"
CITY_STEM = "berlin_weather_data_"


def audit_stamp(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Insert and update audit times, one literal per statement."""
    t = F.lit(run_time).cast("timestamp_ntz")
    return df.select("customer_id", t.alias("cdc_insert_timestamp"), t.alias("cdc_update_timestamp"))


def with_record_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("record_hash", record_hash(df.columns))


def run_names(stamps: DataFrame, time_col: str) -> DataFrame:
    """File-name stamp and landing names for each distinct run time."""
    s = run_stamp(time_col)
    return stamps.select(time_col).distinct().select(
        F.col(time_col).alias("requested_at"),
        s.alias("stamp"),
        F.concat(F.lit(COMBINED_STEM), s, F.lit(".parquet")).alias("combined_name"),
        F.concat(F.lit(CITY_STEM), s, F.lit(".parquet")).alias("berlin_name"),
    )


def epoch_seconds_to_ntz_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return epoch_seconds_report(landed_weather(spark, landing))


def epoch_nanos_to_ntz_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    values = read_landed(spark, landing, "customers").select(F.col("updated_at").alias("updated_at_ns")).distinct()
    return values.select("updated_at_ns", epoch_nanos_to_ntz("updated_at_ns").alias("ts"))


def timestamp_to_date_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    values = read_landed(spark, landing, "customers").select(F.col("updated_at").alias("updated_at_ns")).distinct()
    return values.select("updated_at_ns", F.to_date(epoch_nanos_to_ntz("updated_at_ns")).alias("day"))


# Declared fields over stores; ``region`` is absent from the files.
STORE_FIELDS = (
    Column("store_id", "bigint"),
    Column("store_name", "string"),
    Column("latitude", "double"),
    Column("region", "string"),
)


def record_field_cast_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return external_scan(read_landed(spark, landing, "stores"), STORE_FIELDS)


def numeric_coercion_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return weather_code_as_integer(landed_weather(spark, landing))


def record_hash_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return with_record_hash(raw_customers(spark, landing))


AUDIT_RUN_TIME = dt.datetime(2025, 3, 1)


def audit_timestamp_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return audit_stamp(raw_customers(spark, landing), AUDIT_RUN_TIME)


def run_stamp_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return run_names(read_landed(spark, landing, "weather_requests"), "requested_at")


def timestamp_text_format_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return raw_sales_transactions(spark, landing).select(
        "transaction_id",
        timestamp_text("created_at").alias("created_at_text"),
        timestamp_text("updated_at").alias("updated_at_text"),
    )


PREVIEW_ROWS = 10


def preview_limit_from_landing(spark: SparkSession, landing: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return raw_inventory(spark, landing).limit(n)


def peek_record(df: DataFrame) -> DataFrame:
    """One row of a table as a JSON object text, nulls written out."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")).limit(1)


def stage_peek_parquet_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return peek_record(read_landed(spark, landing, "inventory"))


# A declared column the landed customer files do not carry.
LOYALTY_TIER = Column("loyalty_tier", "string")


def external_parquet_scan_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return external_table(read_landed(spark, landing, "customers_next"), CUSTOMERS, [LOYALTY_TIER])


EPOCH_SECONDS_TO_NTZ_SQL = f"""
SELECT file_name, location, date, {R.seconds_ts('sunrise')} AS sunrise_ts, {R.seconds_ts('sunset')} AS sunset_ts
FROM weather_daily"""
EPOCH_NANOS_TO_NTZ_SQL = f"SELECT DISTINCT updated_at AS updated_at_ns, {R.nanos_ts('updated_at')} AS ts FROM customers"
TIMESTAMP_TO_DATE_SQL = (
    f"SELECT DISTINCT updated_at AS updated_at_ns, CAST({R.nanos_ts('updated_at')} AS DATE) AS day FROM customers"
)
RECORD_FIELD_CAST_SQL = "SELECT store_id, store_name, latitude, CAST(NULL AS VARCHAR) AS region FROM stores"
NUMERIC_COERCION_SQL = f"""
SELECT file_name, location, date,
       CASE WHEN NOT {R.not_nan('weather_code')} THEN NULL
            ELSE CAST(round(CAST(weather_code AS DOUBLE)) AS BIGINT) END AS weather_code_int
FROM weather_daily"""
AUDIT_TIMESTAMP_SQL = """
SELECT customer_id, TIMESTAMP '2025-03-01 00:00:00' AS cdc_insert_timestamp,
       TIMESTAMP '2025-03-01 00:00:00' AS cdc_update_timestamp
FROM customers"""
RUN_STAMP_SQL = """
SELECT requested_at, strftime(requested_at, '%Y-%m-%d_%H-%M-%S') AS stamp,
       'all_weather_data_' || strftime(requested_at, '%Y-%m-%d_%H-%M-%S') || '.parquet' AS combined_name,
       'berlin_weather_data_' || strftime(requested_at, '%Y-%m-%d_%H-%M-%S') || '.parquet' AS berlin_name
FROM (SELECT DISTINCT requested_at FROM weather_requests)"""
TIMESTAMP_TEXT_FORMAT_SQL = f"""
SELECT transaction_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at_text,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at_text
FROM ({R.RAW_SALES_TRANSACTIONS})"""
EXTERNAL_PARQUET_SCAN_SQL = """
SELECT customer_id, address, card_number, city, country, postal_code,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(NULL AS VARCHAR) AS loyalty_tier
FROM customers_next"""
