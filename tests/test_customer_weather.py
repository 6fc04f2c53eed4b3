import datetime as dt

import pytest
from pyspark.sql import functions as F

from storecast.plans.customer_weather import (
    CUSTOMER_DIGITS,
    CUSTOMER_WEATHER_ALL_SQL,
    CUSTOMER_WEATHER_CITY_SQL,
    customer_weather_all,
    customer_weather_all_from_landing,
    customer_weather_city_from_landing,
)
from tests.conftest import assert_same_rows, data_dir, duck, scales


@pytest.mark.parametrize("scale", scales("sf0.001", "sf0.01", "odd"))
def test_city_view_matches_sql(spark, scale):
    df = customer_weather_city_from_landing(spark, data_dir(scale))
    assert len(df.columns) == 15
    assert_same_rows(df, duck(scale).execute(CUSTOMER_WEATHER_CITY_SQL).fetchall())


def test_all_locations_matches_sql_and_hashes_are_consistent(spark):
    df = customer_weather_all_from_landing(spark, data_dir())
    assert_same_rows(df.drop("record_hash"), duck().execute(CUSTOMER_WEATHER_ALL_SQL).fetchall())
    per_row = df.groupBy(*[c for c in df.columns if c != "record_hash"]).agg(F.count_distinct("record_hash").alias("n"))
    assert per_row.where("n > 1").count() == 0
    assert df.select("record_hash").distinct().count() == df.drop("record_hash").distinct().count()


def test_city_view_broadcasts_weather(spark):
    df = customer_weather_city_from_landing(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fingerprints_share_the_customers_part(spark):
    """Only the weather's part is new in each row, which keeps files of all pairs small."""
    customers = spark.createDataFrame(
        [(i, "c", "x", "1", "n", dt.datetime(2024, 1, 1)) for i in (1, 2)],
        "customer_id long, city string, country string, postal_code string, card_number string, updated_at timestamp_ntz",
    )
    weather = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), f"place {i}", 1.0, 2.0, 0.0, 3.0, 4.0) for i in range(20)],
        "date_col timestamp_ntz, location_name string, temperature_2m_mean double, temperature_2m_max double, "
        "temperature_2m_min double, weather_code double, sunshine_duration double",
    )
    hashes = [r["record_hash"] for r in customer_weather_all(customers, weather).collect()]
    assert len(set(hashes)) == 40
    assert len({h[:CUSTOMER_DIGITS] for h in hashes}) == 2
    assert len({h[CUSTOMER_DIGITS:] for h in hashes}) == 20


def test_joined_rows_come_day_by_day(spark):
    """Rows with the same weather lie together, which keeps files of all pairs small."""
    days = [dt.datetime(2024, 1, 1 + i) for i in range(5)]
    customers = spark.createDataFrame(
        [(i, "c", "x", "1", "n", days[i % 5]) for i in range(200)],
        "customer_id long, city string, country string, postal_code string, card_number string, updated_at timestamp_ntz",
    )
    weather = spark.createDataFrame(
        [(day, f"place {i}", 1.0, 2.0, 0.0, 3.0, 4.0) for day in days for i in range(3)],
        "date_col timestamp_ntz, location_name string, temperature_2m_mean double, temperature_2m_max double, "
        "temperature_2m_min double, weather_code double, sunshine_duration double",
    )
    rows = customer_weather_all(customers, weather, distinct_rows=True)
    for source in (rows, rows.where("customer_id IS NOT NULL")):
        placed = source.select(F.spark_partition_id().alias("part"), "weather_date").collect()
        assert len(placed) == 600
        for part in {r["part"] for r in placed}:
            found = [r["weather_date"] for r in placed if r["part"] == part]
            assert found == sorted(found)
