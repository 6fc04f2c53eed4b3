"""Named views in the ``analytics`` database.

A view stores its query, not rows, so it reads the landed files as they are
whenever it is queried.  The view text is Spark SQL over the landed Parquet
paths, with the same time conversions as the DataFrame readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storecast.functions.time import EPOCH_NTZ, MICROS_PER_SECOND, NANOS_PER_SECOND
from storecast.plans.customer_weather import CITY_LATITUDE, CITY_LONGITUDE
from storecast.sinks.catalog import ensure_namespace
from storecast.session import ensure_reader_settings
from storecast.sinks.files import WEATHER_FOLDER
from storecast.sources.landed import landed_path
from storecast.tables import CUSTOMERS, WEATHER, TableSpec

ANALYTICS_DB = "analytics"
CITY_VIEW = "customer_weather_berlyn"

def seconds_sql(seconds: str) -> str:
    """Epoch seconds as UTC wall clock."""
    return f"timestampadd(SECOND, {seconds}, {EPOCH_NTZ})"


def whole_seconds_sql(value: str, per_second: int) -> str:
    """A count of fractions since the epoch as whole-second UTC wall clock, half away from zero."""
    half = per_second // 2
    bump = f"CASE WHEN {value} % {per_second} >= {half} THEN 1 WHEN {value} % {per_second} <= -{half} THEN -1 ELSE 0 END"
    return seconds_sql(f"(({value} div {per_second}) + {bump})")


def declared_sql(spec: TableSpec, stored: T.StructType) -> str:
    """The declared columns of a table as Spark SQL over stored fields, typed as the raw tables are."""
    types = {f.name: f.dataType for f in stored.fields}
    out = []
    for column in spec.columns:
        value, kind = f"`{column.field}`", types.get(column.field)
        if kind is None:
            value = f"CAST(NULL AS {column.type})"
        elif column.kind == "instant" and kind == T.LongType():
            value = whole_seconds_sql(value, NANOS_PER_SECOND)
        elif column.kind == "instant":
            zoned = kind == T.TimestampType()
            micros = f"unix_micros({value})" if zoned else f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {value})"
            value = whole_seconds_sql(micros, MICROS_PER_SECOND)
        elif column.kind == "epoch_s":
            value = seconds_sql(value)
        else:
            value = f"CAST({value} AS {column.type})"
        out.append(f"{value} AS `{column.name}`")
    return ", ".join(out)


def city_view_sql(
    spark: SparkSession,
    customers: str,
    weather: str,
    runs: str = "true",
    latitude: float = CITY_LATITUDE,
    longitude: float = CITY_LONGITUDE,
) -> str:
    """The city view over a customers snapshot and weather files (paths, which may hold ``*``).

    ``runs`` is a condition on stored weather rows.
    """
    typed = {path: declared_sql(spec, spark.read.parquet(path).schema) for spec, path in ((CUSTOMERS, customers), (WEATHER, weather))}
    place = f"latitude = {float(latitude)!r}D AND longitude = {float(longitude)!r}D"
    return f"""
SELECT c.customer_id, c.city, c.country, c.postal_code, c.card_number, c.updated_at,
       w.date_col AS weather_date, w.location_name, w.temperature_2m_mean, w.latitude, w.longitude,
       w.temperature_2m_max, w.temperature_2m_min, w.weather_code, w.sunshine_duration
FROM (SELECT {typed[customers]} FROM parquet.`{customers}`) c
JOIN (SELECT {typed[weather]} FROM parquet.`{weather}` WHERE ({runs}) AND {place}) w
  ON to_date(c.updated_at) = to_date(w.date_col)"""


def stage_city_view_sql(spark: SparkSession, stage_root: str) -> str:
    """The city view over a stage's customers snapshot and all of its combined weather runs."""
    weather = f"{stage_root.rstrip('/')}/{WEATHER_FOLDER}/all_weather_data_*.parquet"
    return city_view_sql(spark, landed_path(stage_root, "customers"), weather)


def define_city_view(spark: SparkSession, sql: str) -> str:
    """Create or replace ``analytics.customer_weather_berlyn``; returns its name."""
    ensure_namespace(spark, ANALYTICS_DB)
    name = f"{ANALYTICS_DB}.{CITY_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return name


def analytics_view_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    ensure_reader_settings(spark)
    runs = "file_name RLIKE '^(?:.*all_weather.*\\\\.parquet)$'"
    sql = city_view_sql(spark, landed_path(landing, "customers"), landed_path(landing, "weather_daily"), runs)
    name = define_city_view(spark, sql)
    return spark.sql(f"SELECT count(*) AS row_count FROM {name}")
