import datetime as dt

import pytest
from pyspark.sql import functions as F
from storecast.plans.customer_weather import customer_weather_all, customer_weather_city
from storecast.sources.external import external_scan, external_table
from storecast.tables import CUSTOMERS, WEATHER, Column

LINES = "file_path string, line_no long, line string"


def test_nanosecond_and_microsecond_files_read_alike(spark):
    instants = [dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2023, 6, 1, 12, 0, 0)]
    micros = spark.createDataFrame([(1, t, t) for t in instants], "customer_id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    nanos = micros.select(
        "customer_id",
        (F.unix_micros(F.col("created_at").cast("timestamp")) * 1000).alias("created_at"),
        (F.unix_micros(F.col("updated_at").cast("timestamp")) * 1000).alias("updated_at"),
    )
    a = external_table(micros, CUSTOMERS).collect()
    b = external_table(nanos, CUSTOMERS).collect()
    assert a == b and a[0]["address"] is None


def test_city_join_drops_unmatched_days_and_ignores_geography(spark):
    weather_rows = spark.createDataFrame(
        [
            (1704067200 * 10**9, "berlin", 52.52, 13.41, 1.0, 2.0, 3.0, 4.0, 5.0, 1704090000, 1704120000, "all_weather_data_x.parquet"),
            (1704067200 * 10**9, "paris", 48.85, 2.35, 9.0, 9.0, 9.0, 9.0, 9.0, 1704090000, 1704120000, "all_weather_data_x.parquet"),
        ],
        "date long, location string, latitude double, longitude double, temperature_2m_mean float, weather_code float, "
        "sunshine_duration float, temperature_2m_max float, temperature_2m_min float, sunrise long, sunset long, file_name string",
    )
    from storecast.sources.external import external_table as ext

    weather = ext(weather_rows, WEATHER)
    customers = spark.createDataFrame(
        [
            (1, "Paris", dt.datetime(2024, 1, 1, 23, 59, 59)),
            (2, "Berlin", None),
            (3, "Berlin", dt.datetime(2030, 1, 1)),
        ],
        "customer_id long, city string, updated_at timestamp_ntz",
    ).select("customer_id", "city", F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("postal_code"), F.lit(None).cast("string").alias("card_number"), "updated_at")
    rows = customer_weather_city(customers, weather).collect()
    assert [(r["customer_id"], r["city"], r["location_name"]) for r in rows] == [(1, "Paris", "berlin")]


def test_weather_rows_differing_in_unused_columns_count_once(spark):
    day = dt.datetime(2024, 1, 1)
    weather = spark.createDataFrame(
        [(day, "berlin", 1.0, 1.0, 0.0, 2.0, 3.0, 4.0, 1), (day, "berlin", 1.0, 1.0, -0.0, 2.0, 3.0, 4.0, 2)],
        "date_col timestamp_ntz, location_name string, latitude double, longitude double, temperature_2m_mean double, "
        "temperature_2m_max double, temperature_2m_min double, weather_code double, sunrise long",
    ).withColumn("sunshine_duration", F.lit(1.0))
    customers = spark.createDataFrame(
        [(1, "Paris", "FR", "1", "2", day)],
        "customer_id long, city string, country string, postal_code string, card_number string, updated_at timestamp_ntz",
    )
    assert customer_weather_all(customers, weather, distinct_rows=True).count() == 1
    hashes = {r.record_hash for r in customer_weather_all(customers, weather).collect()}
    assert len(hashes) == 1


def test_text_that_is_no_number_fails_a_declared_integer(spark):
    stores = [Column("store_id", "bigint")]
    good = spark.createDataFrame([("3.0",), (None,)], "store_id string")
    assert [r.store_id for r in external_scan(good, stores).collect()] == [3, None]
    with pytest.raises(Exception, match="not a number"):
        external_scan(spark.createDataFrame([("two",)], "store_id string"), stores).collect()
