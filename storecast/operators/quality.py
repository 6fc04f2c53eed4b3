"""Key quality checks: row, null-key and duplicate-key counts per table.

Every count comes from one aggregate per table, so Spark computes partial
counts on each partition and the distinct-key count goes through its usual
expand-and-aggregate rewrite, which pre-aggregates a hot key before the
shuffle.  Only the one-row result of each table reaches the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.tables import key_of

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["table", "status", "row_count", "null_check", "duplicate_check"]


class QualityGateError(ValueError):
    """Raised when a checked table has no rows."""


def _require(df: DataFrame, key: str, table: str) -> None:
    if key not in df.columns:
        raise ValueError(f"table {table} has no key column {key}")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, repeats and nulls included."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, df in tables.items()]
    return _union(parts)


def null_key_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``table_name, null_keys``: rows whose key is null (0 for an empty table)."""
    parts = []
    for name, df in tables.items():
        _require(df, keys[name], name)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count_if(F.col(keys[name]).isNull()).alias("null_keys")))
    return _union(parts)


def duplicate_key_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``table_name, duplicates``: rows minus distinct non-null keys.

    Every null key counts as a duplicate, so keys 1, 1, 2, NULL give 2.
    """
    parts = []
    for name, df in tables.items():
        _require(df, keys[name], name)
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                (F.count("*") - F.count_distinct(F.col(keys[name]))).alias("duplicates"),
            )
        )
    return _union(parts)


def table_quality(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """One report row for a table: status, row, null-key and duplicate-key counts."""
    key = key or key_of(table)
    _require(df, key, table)
    k = F.col(key)
    metrics = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(k.isNull()).alias("null_check"),
        (F.count("*") - F.count_distinct(k)).alias("duplicate_check"),
    )
    return metrics.select(
        F.lit(table).alias("table"),
        F.when(F.col("row_count") > 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        "row_count",
        "null_check",
        "duplicate_check",
    )


def quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """Report rows for every table, in the given order."""
    keys = keys or {}
    return _union([table_quality(df, name, keys.get(name)) for name, df in tables.items()])


def enforce_gate(report_rows: Iterable) -> None:
    """Warn on null and duplicate keys; raise when any table failed."""
    failed = []
    for r in report_rows:
        if r["null_check"]:
            log.warning("table %s has %d rows with a null key", r["table"], r["null_check"])
        if r["duplicate_check"]:
            log.warning("table %s has %d duplicate key rows", r["table"], r["duplicate_check"])
        if r["status"] != "passed":
            failed.append(r["table"])
    if failed:
        raise QualityGateError(f"tables with no rows: {', '.join(failed)}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
