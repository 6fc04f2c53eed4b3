"""Landed tables: one Parquet dataset per table under a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.session import ensure_reader_settings


def landed_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read the landed ``<name>.parquet`` dataset under ``landing``."""
    ensure_reader_settings(spark)
    return spark.read.parquet(landed_path(landing, name))
