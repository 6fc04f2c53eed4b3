"""Sales extract: snapshot retail tables, validate each snapshot, publish it.

Each table is read whole from the source and written to a work folder outside
the stage.  The written snapshot is checked (row, null-key and duplicate-key
counts) and only then moved to ``<table>.parquet`` in the sales stage.  An empty table
fails the job at that table, so no later table is landed; null and duplicate
keys only warn.  The report is one row per landed table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from storecast.operators.quality import QualityGateError, enforce_gate, table_quality
from storecast.session import new_run_dir
from storecast.sinks.publish import publish, work_folder
from storecast.sources.jdbc import JdbcSettings, JdbcSource, scan_table
from storecast.sources.landed import read_landed
from storecast.tables import key_of

log = logging.getLogger(__name__)

# Tables of one extract run, in the order they are landed.
EXTRACT_TABLES = ["stores", "sale_transactions", "inventory", "customers", "products"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_check", T.LongType()),
        T.StructField("duplicate_check", T.LongType()),
    ]
)


def prepare_snapshot(source: DataFrame, table: str, folder: str) -> Row:
    """Write a table to ``<folder>/<table>.parquet`` and check what was written; returns its report."""
    path = f"{folder}/{table}.parquet"
    source.write.parquet(path)
    report = table_quality(source.sparkSession.read.parquet(path), table, key_of(table)).first()
    enforce_gate([report])
    return report


def extract_sales(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    stage_root: str,
    tables: Sequence[str] = EXTRACT_TABLES,
) -> DataFrame:
    """Land each table as ``<stage_root>/<table>.parquet`` and report on it."""
    work, reports = work_folder(stage_root), []
    for table in tables:
        report = prepare_snapshot(read_source(table), table, work)
        publish(spark, {f"{work}/{table}.parquet": f"{stage_root.rstrip('/')}/{table}.parquet"}, work)
        log.info("landed %s: %d rows", table, report["row_count"])
        reports.append(tuple(report))
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def jdbc_source(spark: SparkSession, settings: JdbcSettings, partitions: int = 8) -> Callable[[str], DataFrame]:
    """Whole-table reads from the sales database, split on each table's key."""

    source = JdbcSource(spark, settings)

    def read(table: str) -> DataFrame:
        return scan_table(source, table, key_of(table), partitions)

    return read


def sales_extract_job_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The extract with landed snapshots standing in for the source database."""
    stage = new_run_dir(spark, "sales_stage")
    return extract_sales(spark, lambda t: read_landed(spark, landing, t), stage)


__all__ = ["QualityGateError", "extract_sales", "jdbc_source", "sales_extract_job_from_landing"]
