"""Customers joined to daily weather on the day they were last updated.

The join key is the calendar day of the customer's ``updated_at`` (after
whole-second rounding, so 23:59:59.5 falls on the next day) against the day of
the weather row.  Geography plays no part: the city view gives one location's
weather to every customer, the all-locations join gives every location's.

Weather is the small side (days x locations x runs) and is broadcast after a
bounded count; customers are never shuffled on the day key, which has only a
few hundred values and can be heavily skewed.

A joined row's fingerprint is the customer's followed by the weather row's.  Each
is taken once, before the join, and the customer's part, the same for all
locations, takes next to no room in compressed files and shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.hashing import record_hash
from storecast.operators.joins import join_small_side
from storecast.plans import duckdb_sql as R
from storecast.plans.raw import raw_customers
from storecast.plans.weather import filter_by_coordinates, landed_weather, raw_weather
from storecast.session import dealt_out

# Coordinates of the city the analytics view is defined for (Berlin).
CITY_LATITUDE = 52.52
CITY_LONGITUDE = 13.41

CITY_COLUMNS = [
    "customer_id", "city", "country", "postal_code", "card_number", "updated_at",
    "weather_date", "location_name", "temperature_2m_mean", "latitude", "longitude",
    "temperature_2m_max", "temperature_2m_min", "weather_code", "sunshine_duration",
]

WEATHER_MEASURES = ["temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "weather_code", "sunshine_duration"]

# Columns of the change-tracking source, in fingerprint order.
CDC_SOURCE_COLUMNS = [
    "customer_id", "city", "country", "postal_code", "card_number", "updated_at",
    "weather_date", "location", "weather_temp_mean", "weather_temp_max", "weather_temp_min",
    "weather_code", "weather_sunshine",
]


# Hex digits of the two parts of a joined row's fingerprint.  Weather rows are few (places
# times days), so 64 bits tell them apart: two of a million are alike at odds of 1 to 10**7.
CUSTOMER_DIGITS = 32
WEATHER_DIGITS = 16


def _with_fingerprint(df: DataFrame, name: str, digits: int) -> DataFrame:
    """The rows with the leading digits of their SHA-256; the day of the join is no part of it."""
    return df.withColumn(name, F.substring(record_hash([c for c in df.columns if c != "_day"]), 1, digits))


def _by_day(customers: DataFrame) -> DataFrame:
    """Customers in order of their day within each partition, which the joined rows keep.

    Neighbouring customers then come with the same weather rows, so files of joined rows
    compress far better.  Spark leaves out a sort right before a join; the filter, which
    lets every row through, keeps it.
    """
    return customers.sortWithinPartitions("_day", "customer_id").where(F.monotonically_increasing_id() >= 0)


def _join_on_day(
    customers: DataFrame, weather: DataFrame, distinct_rows: bool = False, fingerprints: bool = False
) -> DataFrame:
    c = customers.select(
        "customer_id", "city", "country", "postal_code", "card_number", "updated_at",
        F.to_date("updated_at").alias("_day"),
    ).where(F.col("_day").isNotNull())
    w = weather.withColumnRenamed("date_col", "weather_date").withColumn("_day", F.to_date("weather_date"))
    if distinct_rows:
        # Distinct inputs give a distinct join, so repeats are removed before the
        # join multiplies them by the number of locations.  Customers are dealt out by
        # their id here, so that later steps per customer need not move the joined rows.
        # The id of nameless customers is a plain null, so that a filter on it drops them from the plan.
        known = dealt_out(c.where("customer_id IS NOT NULL"), "customer_id")
        nameless = c.where("customer_id IS NULL").withColumn("customer_id", F.lit(None).cast(c.schema["customer_id"].dataType))
        c, w = _by_day(known.distinct()).unionByName(nameless.distinct()), w.distinct()
    if fingerprints:
        c = _with_fingerprint(c, "_customer_fingerprint", CUSTOMER_DIGITS)
        w = _with_fingerprint(w, "_weather_fingerprint", WEATHER_DIGITS)
    return join_small_side(c, w, ["_day"], "inner").drop("_day")


def customer_weather_city(
    customers: DataFrame, weather: DataFrame, latitude: float = CITY_LATITUDE, longitude: float = CITY_LONGITUDE
) -> DataFrame:
    """Each customer next to one city's weather on the day of its last update."""
    city = filter_by_coordinates(weather, latitude, longitude)
    return _join_on_day(customers, city).select(*CITY_COLUMNS)


def customer_weather_all(customers: DataFrame, weather: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Each customer next to every location's weather on that day, fingerprinted.

    With ``distinct_rows`` exact repeated output rows appear once.
    """
    # Only columns of the result may tell rows apart; -0.0 equals 0.0 and must hash alike.
    zero = {c: F.when(F.col(c) == 0, F.abs(c)).otherwise(F.col(c)) for c in WEATHER_MEASURES}
    weather = weather.select("date_col", "location_name", *[value.alias(c) for c, value in zero.items()])
    return _join_on_day(customers, weather, distinct_rows, fingerprints=True).select(
        "customer_id", "city", "country", "postal_code", "card_number", "updated_at", "weather_date",
        F.col("location_name").alias("location"),
        F.col("temperature_2m_mean").alias("weather_temp_mean"),
        F.col("temperature_2m_max").alias("weather_temp_max"),
        F.col("temperature_2m_min").alias("weather_temp_min"),
        "weather_code",
        F.col("sunshine_duration").alias("weather_sunshine"),
        F.concat("_customer_fingerprint", "_weather_fingerprint").alias("record_hash"),
    )


def customer_weather_city_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return customer_weather_city(raw_customers(spark, landing), raw_weather(landed_weather(spark, landing)))


def customer_weather_all_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return customer_weather_all(raw_customers(spark, landing), raw_weather(landed_weather(spark, landing)))


CUSTOMER_WEATHER_CITY_SQL = f"""
WITH c AS ({R.RAW_CUSTOMERS}), w AS ({R.RAW_WEATHER})
SELECT c.customer_id, c.city, c.country, c.postal_code, c.card_number, c.updated_at,
       w.date_col AS weather_date, w.location_name, w.temperature_2m_mean, w.latitude, w.longitude,
       w.temperature_2m_max, w.temperature_2m_min, w.weather_code, w.sunshine_duration
FROM c JOIN w ON CAST(c.updated_at AS DATE) = CAST(w.date_col AS DATE)
WHERE w.latitude = 52.52 AND w.longitude = 13.41
"""

# The fingerprint's exact value is open, so the SQL statement leaves it out.
CUSTOMER_WEATHER_ALL_SQL = f"""
WITH c AS ({R.RAW_CUSTOMERS}), w AS ({R.RAW_WEATHER})
SELECT c.customer_id, c.city, c.country, c.postal_code, c.card_number, c.updated_at,
       w.date_col AS weather_date, w.location_name AS location,
       w.temperature_2m_mean AS weather_temp_mean, w.temperature_2m_max AS weather_temp_max,
       w.temperature_2m_min AS weather_temp_min, w.weather_code, w.sunshine_duration AS weather_sunshine
FROM c JOIN w ON CAST(c.updated_at AS DATE) = CAST(w.date_col AS DATE)
"""
