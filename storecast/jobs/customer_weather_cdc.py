"""Customer-weather change tracking, run by run.

Each run joins one customer extract to every location's weather of the latest
combined weather run, fingerprints each row and merges the result into the
change table on ``(customer_id, weather_date, location)``.  The table is
created on first use and never recreated; each run commits one complete new
version (see :mod:`storecast.sinks.versioned`), so a stopped run leaves the
previous version in place and a replayed run changes nothing but null-key rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.functions.numeric import round_half_away_to_long
from storecast.operators.merge import (
    DuplicateSourceKeyError,
    check_unique_source,
    merge,
    merge_inserts,
    merge_updates,
)
from storecast.plans.customer_weather import CDC_SOURCE_COLUMNS, customer_weather_all
from storecast.plans.raw import raw_customers, raw_customers_next
from storecast.plans.weather import landed_weather, latest_combined_file, raw_weather
from storecast.session import join_where_dealt, new_run_dir
from storecast.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_KEYS = ("customer_id", "weather_date", "location")
# The column that the source's rows are dealt out by (see customer_weather_all).
DEALT_BY = "customer_id"

CDC_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("weather_date", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
        T.StructField("weather_temp_mean", T.DoubleType()),
        T.StructField("weather_temp_max", T.DoubleType()),
        T.StructField("weather_temp_min", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
        T.StructField("weather_sunshine", T.DoubleType()),
        T.StructField("cdc_insert_timestamp", T.TimestampNTZType()),
        T.StructField("cdc_update_timestamp", T.TimestampNTZType()),
        T.StructField("cdc_operation", T.StringType()),
        T.StructField("record_hash", T.StringType()),
    ]
)

# Clocks of the two extract runs the registered queries replay.
FIRST_RUN = dt.datetime(2025, 3, 1)
SECOND_RUN = dt.datetime(2025, 3, 2)


def latest_combined_run(weather_rows: DataFrame) -> DataFrame:
    """Raw weather of the combined run file with the greatest stamp."""
    return raw_weather(latest_combined_file(weather_rows))


def cdc_source(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Merge source for one extract: fingerprinted rows, exact repeats once.

    The fingerprint is taken while the weather code is still the float read
    from the file; the stored code is that float rounded half away from zero.
    """
    rows = customer_weather_all(customers, weather, distinct_rows=True)
    return rows.withColumn("weather_code", round_half_away_to_long(F.col("weather_code"), T.DoubleType()))


class CustomerWeatherCdc:
    """The change table under ``root`` and the runs that update it."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = DEFAULT_KEYS):
        self.spark = spark
        self.keys = tuple(keys)
        self.table = VersionedTable(spark, root, CDC_SCHEMA)
        join_where_dealt(spark)

    def read(self) -> DataFrame:
        return self.table.read()

    def run(
        self,
        customers: DataFrame,
        weather: DataFrame,
        clock: dt.datetime,
        batch_key: str | None = None,
        before_commit: Callable[[str], None] | None = None,
    ) -> int:
        """Merge one extract at ``clock`` and commit a new version.

        Duplicate source keys fail the run before anything is written.
        """
        # Read again for the check, which needs the keys only, as keeping all joined rows costs more.
        source = cdc_source(customers, weather)
        check_unique_source(source, self.keys)
        target, base = self.table.read_with_version()
        merged = merge(target, source, self.keys, clock, CDC_SOURCE_COLUMNS, DEALT_BY)
        return self.table.commit(merged, batch_key=batch_key, before_commit=before_commit, base_version=base)

    def try_run(
        self,
        customers: DataFrame,
        weather: DataFrame,
        clock: dt.datetime,
        batch_key: str | None = None,
        before_commit: Callable[[str], None] | None = None,
    ) -> int | None:
        """Like :meth:`run`, but a source with duplicate keys only fails this run.

        The rejected run is logged and leaves the table unchanged; returns the
        committed version, or ``None`` when the run was rejected.
        """
        try:
            return self.run(customers, weather, clock, batch_key=batch_key, before_commit=before_commit)
        except DuplicateSourceKeyError as err:
            log.error("change run at %s rejected: %s", clock, err)
            return None


def _before_second_run(spark: SparkSession, landing: str) -> tuple[DataFrame, DataFrame]:
    """The table committed by the first run, and the second run's source.

    A rejected first run leaves the table empty.
    """
    job = CustomerWeatherCdc(spark, new_run_dir(spark, "customer_weather_cdc"))
    weather = latest_combined_run(landed_weather(spark, landing))
    job.try_run(raw_customers(spark, landing), weather, FIRST_RUN)
    return job.read(), cdc_source(raw_customers_next(spark, landing), weather)


def customer_weather_cdc_job_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Two runs (first extract, then the next) into a fresh table.

    A run whose source repeats a key is rejected and leaves the table as it
    was; the other run still applies.
    """
    job = CustomerWeatherCdc(spark, new_run_dir(spark, "customer_weather_cdc"))
    weather = latest_combined_run(landed_weather(spark, landing))
    job.try_run(raw_customers(spark, landing), weather, FIRST_RUN)
    job.try_run(raw_customers_next(spark, landing), weather, SECOND_RUN)
    return job.read()


def cdc_merge_insert_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    target, second = _before_second_run(spark, landing)
    return merge_inserts(target, second, DEFAULT_KEYS, SECOND_RUN, CDC_SOURCE_COLUMNS, DEALT_BY)


def cdc_merge_update_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    target, second = _before_second_run(spark, landing)
    check_unique_source(second, DEFAULT_KEYS)
    return merge_updates(target, second, DEFAULT_KEYS, SECOND_RUN, CDC_SOURCE_COLUMNS, DEALT_BY)


def cdc_merge_upsert_from_landing(spark: SparkSession, landing: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    target, second = _before_second_run(spark, landing)
    check_unique_source(second, keys)
    return merge(target, second, keys, SECOND_RUN, CDC_SOURCE_COLUMNS, DEALT_BY)


def _source_sql(customers_sql: str) -> str:
    return f"""
  SELECT DISTINCT c.customer_id, c.city, c.country, c.postal_code, c.card_number, c.updated_at,
         w.date_col AS weather_date, w.location_name AS location, w.temperature_2m_mean AS weather_temp_mean,
         w.temperature_2m_max AS weather_temp_max, w.temperature_2m_min AS weather_temp_min,
         w.weather_code AS code_f, w.sunshine_duration AS weather_sunshine
  FROM ({customers_sql}) c JOIN w ON CAST(c.updated_at AS DATE) = CAST(w.date_col AS DATE)"""


_NEXT_CUSTOMERS = """
  SELECT customer_id, address, card_number, city, country, postal_code,
         CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM customers_next"""
_DATA = (
    "customer_id, city, country, postal_code, card_number, updated_at, weather_date, location, "
    "weather_temp_mean, weather_temp_max, weather_temp_min, code_f, weather_sunshine"
)
_KEYS_PRESENT = "{a}.customer_id IS NOT NULL AND {a}.weather_date IS NOT NULL AND {a}.location IS NOT NULL"
_SAME_KEY = "t.customer_id = s.customer_id AND t.weather_date = s.weather_date AND t.location = s.location"
_DIFFERS = " OR ".join(f"t.{c} IS DISTINCT FROM s.{c}" for c in _DATA.split(", "))
_OUT = (
    "customer_id, city, country, postal_code, card_number, updated_at, weather_date, location, weather_temp_mean, "
    "weather_temp_max, weather_temp_min, CASE WHEN {nn} THEN CAST(round(code_f) AS BIGINT) END AS weather_code, "
    "weather_sunshine, ins AS cdc_insert_timestamp, upd AS cdc_update_timestamp, op AS cdc_operation"
).replace("{nn}", "lower(CAST(code_f AS VARCHAR)) NOT LIKE '%nan%'")

# The change table after both runs, without the fingerprint (its value is open).
CDC_TWO_RUNS_SQL_TEMPLATE = """
WITH wr AS (SELECT * FROM weather_daily WHERE regexp_full_match(file_name, 'all_weather_data_.*\\.parquet')),
latest AS (SELECT max(file_name) AS f FROM wr),
w AS ({raw_weather} AND file_name = (SELECT f FROM latest)),
s1 AS ({s1}),
s2 AS ({s2}),
t AS (SELECT *, TIMESTAMP '2025-03-01' AS ins, TIMESTAMP '2025-03-01' AS upd, 'INSERT' AS op FROM s1),
matched AS (SELECT t.* FROM t JOIN s2 s ON {same_key}),
inserted AS (
  SELECT s.*, TIMESTAMP '2025-03-02' AS ins, TIMESTAMP '2025-03-02' AS upd, 'INSERT' AS op FROM s2 s
  WHERE NOT ({s_present}) OR NOT EXISTS (SELECT 1 FROM t WHERE {same_key})),
updated AS (
  SELECT s.*, t.ins, TIMESTAMP '2025-03-02' AS upd, 'UPDATE' AS op FROM t JOIN s2 s ON {same_key}
  WHERE {differs}),
kept AS (
  SELECT t.* FROM t WHERE NOT ({t_present})
     OR NOT EXISTS (SELECT 1 FROM s2 s WHERE {same_key} AND ({differs})))
SELECT {out} FROM {which}"""


def _two_runs_sql(which: str) -> str:
    from storecast.plans import duckdb_sql as R

    return CDC_TWO_RUNS_SQL_TEMPLATE.format(
        raw_weather=R.RAW_WEATHER,
        s1=_source_sql(R.RAW_CUSTOMERS),
        s2=_source_sql(_NEXT_CUSTOMERS),
        same_key=_SAME_KEY,
        s_present=_KEYS_PRESENT.format(a="s"),
        t_present=_KEYS_PRESENT.format(a="t"),
        differs=_DIFFERS,
        out=_OUT,
        which=which,
    )


CDC_MERGE_INSERT_SQL = _two_runs_sql("inserted")
CDC_MERGE_UPDATE_SQL = _two_runs_sql("updated")
CDC_TABLE_AFTER_TWO_RUNS_SQL = _two_runs_sql("(SELECT * FROM inserted UNION ALL SELECT * FROM updated UNION ALL SELECT * FROM kept)")
