"""Weather tables: raw combined runs, run completeness and the latest run.

Landed weather rows carry the name of the file that holds them.  Combined run
files are named ``all_weather_data_<stamp>.parquet`` and per-location files
``<location>_weather_data_<stamp>.parquet``.  Every run repeats the same dates,
so readers either keep all runs (the raw table) or pick the latest complete
combined run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.numeric import round_half_away_to_long
from storecast.functions.time import epoch_seconds_to_ntz, to_whole_second_ntz
from storecast.plans import duckdb_sql as _R
from storecast.sources.external import external_table
from storecast.sources.landed import read_landed
from storecast.tables import WEATHER

# Stamp of a run inside a landed weather file name.
STAMP_REGEX = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"
COMBINED_FILE_REGEX = r"all_weather_data_" + STAMP_REGEX + r"\.parquet"
RUN_FILE_REGEX = r"(.+)_weather_data_" + STAMP_REGEX + r"\.parquet"
# The days every complete run must cover, both ends included.
FIRST_DAY = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2024, 12, 1)


def full_match(col: str, pattern: str):
    return F.col(col).rlike(f"^(?:{pattern})$")


def landed_weather(spark: SparkSession, landing: str) -> DataFrame:
    """All landed weather rows with their file names."""
    return read_landed(spark, landing, "weather_daily")


def raw_weather(weather_rows: DataFrame, pattern: str | None = None) -> DataFrame:
    """Typed raw weather over the combined run files (every run kept)."""
    combined = weather_rows.where(full_match("file_name", pattern or WEATHER.pattern))
    return external_table(combined, WEATHER)


def latest_combined_file(weather_rows: DataFrame) -> DataFrame:
    """Landed rows of the combined run file with the greatest stamp."""
    combined = weather_rows.where(full_match("file_name", COMBINED_FILE_REGEX))
    latest = combined.select(F.max(F.regexp_extract("file_name", STAMP_REGEX, 1))).scalar()
    return combined.where(F.regexp_extract("file_name", STAMP_REGEX, 1) == latest)


def filter_by_coordinates(raw: DataFrame, latitude: float, longitude: float) -> DataFrame:
    """Rows of one location, by exact double equality of both coordinates."""
    return raw.where((F.col("latitude") == F.lit(float(latitude))) & (F.col("longitude") == F.lit(float(longitude))))


def _day_of(weather_rows: DataFrame) -> DataFrame:
    dtype = weather_rows.schema["date"].dataType
    return weather_rows.withColumn("_day", F.to_date(to_whole_second_ntz(F.col("date"), dtype)))


def run_completeness(
    runs: DataFrame,
    all_rows: DataFrame | None = None,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """One row per run stamp: files, locations, days, rows and completeness.

    A run is complete when it holds every location seen in ``all_rows`` (by
    default the runs themselves), each for every day of the covered range.  The
    location count is a scalar subquery, so no weather rows are joined.
    """
    all_rows = runs if all_rows is None else all_rows
    n_days = (last_day - first_day).days + 1
    rows = _day_of(runs).withColumn(
        "run_stamp", F.regexp_extract("file_name", r"_weather_data_" + STAMP_REGEX + r"\.parquet$", 1)
    ).where(F.col("run_stamp") != "")
    in_range = F.col("_day").between(F.lit(first_day), F.lit(last_day))
    all_locations = all_rows.agg(F.count_distinct("location")).scalar()
    return rows.groupBy("run_stamp").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("date").alias("days"),
        F.count("*").alias("rows"),
        (
            F.count_distinct(F.when(in_range, F.col("location")), F.when(in_range, F.col("_day")))
            == all_locations * F.lit(n_days)
        ).alias("complete"),
    )


def latest_complete_stamp(weather_rows: DataFrame) -> DataFrame:
    """One-row frame with the stamp of the latest complete combined run (or none)."""
    combined = weather_rows.where(full_match("file_name", COMBINED_FILE_REGEX))
    report = run_completeness(combined, weather_rows)
    return report.where("complete").agg(F.max("run_stamp").alias("run_stamp")).where(F.col("run_stamp").isNotNull())


def latest_weather_run(weather_rows: DataFrame) -> DataFrame:
    """Typed rows of the latest complete combined run; no rows if none is complete."""
    stamp = latest_complete_stamp(weather_rows).select(
        F.concat(F.lit("all_weather_data_"), F.col("run_stamp"), F.lit(".parquet")).alias("file_name")
    )
    chosen = weather_rows.join(F.broadcast(stamp), "file_name", "left_semi")
    return external_table(chosen, WEATHER)


def weather_monthly_summary(latest: DataFrame) -> DataFrame:
    """Monthly days, mean temperature, sunshine hours and wet days per location."""
    temp = F.col("temperature_2m_mean")
    sun = F.col("sunshine_duration")
    code = F.col("weather_code")
    return latest.groupBy(
        "location_name", F.trunc(F.to_date("date_col"), "month").alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.avg(F.when(~F.isnan(temp), temp)).alias("mean_temp"),
        (F.sum(F.when(~F.isnan(sun), sun)) / F.lit(3600.0)).alias("sunshine_hours"),
        F.count_if(~F.isnan(code) & (code >= 51)).alias("wet_days"),
    )


def location_files(weather_rows: DataFrame) -> DataFrame:
    """Rows of per-location run files, stacked by column name without file names."""
    per_location = weather_rows.where(
        full_match("file_name", RUN_FILE_REGEX) & ~F.col("file_name").startswith("all_weather_data_")
    )
    return per_location.drop("file_name")


def epoch_seconds_report(weather_rows: DataFrame) -> DataFrame:
    """Sunrise and sunset of each landed row as UTC wall clock."""
    return weather_rows.select(
        "file_name", "location", "date",
        epoch_seconds_to_ntz("sunrise").alias("sunrise_ts"),
        epoch_seconds_to_ntz("sunset").alias("sunset_ts"),
    )


def weather_code_as_integer(weather_rows: DataFrame) -> DataFrame:
    """The float weather code of each landed row rounded half away from zero."""
    return weather_rows.select(
        "file_name", "location", "date",
        round_half_away_to_long(F.col("weather_code"), weather_rows.schema["weather_code"].dataType).alias(
            "weather_code_int"
        ),
    )



def raw_weather_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return raw_weather(landed_weather(spark, landing))


# Coordinates of the location the coordinate filter selects (Berlin).
FILTER_LATITUDE = 52.52
FILTER_LONGITUDE = 13.41


def filter_by_coordinates_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return filter_by_coordinates(raw_weather(landed_weather(spark, landing)), FILTER_LATITUDE, FILTER_LONGITUDE)


def weather_run_completeness_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return run_completeness(landed_weather(spark, landing))


def latest_weather_run_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return latest_weather_run(landed_weather(spark, landing))


def weather_monthly_summary_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return weather_monthly_summary(latest_weather_run(landed_weather(spark, landing)))


def union_locations_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return location_files(landed_weather(spark, landing))



RAW_WEATHER_SQL = _R.RAW_WEATHER
FILTER_BY_COORDINATES_SQL = f"SELECT * FROM ({_R.RAW_WEATHER}) WHERE latitude = 52.52 AND longitude = 13.41"
_RUNS = f"""
WITH d AS (
  SELECT *, regexp_extract(file_name, '_weather_data_(\\d{{4}}-\\d{{2}}-\\d{{2}}_\\d{{2}}-\\d{{2}}-\\d{{2}})\\.parquet$', 1) AS run_stamp,
         CAST({_R.nanos_ts('date')} AS DATE) AS day
  FROM weather_daily),
n AS (SELECT count(DISTINCT location) AS n FROM weather_daily),
r AS (
  SELECT run_stamp, count(DISTINCT file_name) AS files, count(DISTINCT location) AS locations,
         count(DISTINCT date) AS days, count(*) AS rows,
         count(DISTINCT CASE WHEN day BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN location || '|' || day END)
           = (SELECT n FROM n) * 701 AS complete
  FROM d WHERE run_stamp <> '' GROUP BY run_stamp)"""
WEATHER_RUN_COMPLETENESS_SQL = _RUNS + "\nSELECT * FROM r"
LATEST_WEATHER_RUN_SQL = _RUNS + f"""
SELECT w.* EXCLUDE (file_name) FROM ({_R.RAW_WEATHER.replace("FROM weather_daily", ", file_name FROM weather_daily")}) w
WHERE w.file_name = (SELECT 'all_weather_data_' || max(run_stamp) || '.parquet' FROM r
                     WHERE complete AND 'all_weather_data_' || run_stamp || '.parquet' IN (SELECT file_name FROM weather_daily))"""
WEATHER_MONTHLY_SUMMARY_SQL = f"""
SELECT location_name, CAST(date_trunc('month', date_col) AS DATE) AS month, count(*) AS days,
       avg(CASE WHEN {_R.not_nan('temperature_2m_mean')} THEN temperature_2m_mean END) AS mean_temp,
       sum(CASE WHEN {_R.not_nan('sunshine_duration')} THEN sunshine_duration END) / 3600.0 AS sunshine_hours,
       count(*) FILTER (WHERE {_R.not_nan('weather_code')} AND weather_code >= 51) AS wet_days
FROM ({LATEST_WEATHER_RUN_SQL})
GROUP BY ALL"""
UNION_LOCATIONS_SQL = """
SELECT * EXCLUDE (file_name) FROM weather_daily
WHERE regexp_full_match(file_name, '(.+)_weather_data_\\d{4}-\\d{2}-\\d{2}_\\d{2}-\\d{2}-\\d{2}\\.parquet')
  AND NOT starts_with(file_name, 'all_weather_data_')"""
