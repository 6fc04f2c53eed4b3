"""Quality reports over the landed retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.operators import approx, orphans, quality
from storecast.sources.landed import read_landed
from storecast.tables import FOREIGN_KEYS, key_of

# Landed retail tables and the key each is checked on, in report order.
CHECKED_TABLES = {
    "customers": "customer_id",
    "customers_next": "customer_id",
    "stores": "store_id",
    "products": "product_id",
    "sale_transactions": "transaction_id",
    "inventory": "inventory_id",
    "sales_managers": "manager_id",
}
# Tables of the quality gate, in the order the extract job checks them.
GATED_TABLES = ["stores", "sale_transactions", "inventory", "customers", "products", "sales_managers"]


def _landed(spark: SparkSession, landing: str, names) -> dict[str, DataFrame]:
    return {n: read_landed(spark, landing, n) for n in names}


def row_count_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return quality.row_counts(_landed(spark, landing, CHECKED_TABLES))


def null_key_count_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return quality.null_key_counts(_landed(spark, landing, CHECKED_TABLES), CHECKED_TABLES)


def duplicate_key_count_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return quality.duplicate_key_counts(_landed(spark, landing, CHECKED_TABLES), CHECKED_TABLES)


def quality_report_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    tables = _landed(spark, landing, GATED_TABLES)
    return quality.quality_report(tables, {n: key_of(n) for n in GATED_TABLES})


def foreign_key_orphans_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    names = {t for fk in FOREIGN_KEYS for t in (fk[0], fk[2])}
    return orphans.foreign_key_orphans(_landed(spark, landing, sorted(names)), FOREIGN_KEYS)


def approx_distinct_customers_per_store_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return approx.approx_distinct_customers_per_store(read_landed(spark, landing, "sale_transactions"))


def approx_key_cardinality_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return approx.approx_key_cardinality(_landed(spark, landing, CHECKED_TABLES), CHECKED_TABLES)


def _per_table(select: str) -> str:
    return "\nUNION ALL\n".join(
        select.format(table=t, key=k) for t, k in CHECKED_TABLES.items()
    )


ROW_COUNT_SQL = _per_table("SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}")
NULL_KEY_COUNT_SQL = _per_table(
    "SELECT '{table}' AS table_name, count(*) FILTER (WHERE {key} IS NULL) AS null_keys FROM {table}"
)
DUPLICATE_KEY_COUNT_SQL = _per_table(
    "SELECT '{table}' AS table_name, count(*) - count(DISTINCT {key}) AS duplicates FROM {table}"
)
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CASE WHEN count(*) > 0 THEN 'passed' ELSE 'failed' END AS status, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {key_of(t)} IS NULL) AS null_check, "
    f"count(*) - count(DISTINCT {key_of(t)}) AS duplicate_check FROM {t}"
    for t in GATED_TABLES
)
FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{fk}>{p}.{pk}' AS constraint_name, count(*) AS orphan_rows, count(DISTINCT c.{fk}) AS orphan_keys "
    f"FROM {c} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{pk} = c.{fk})"
    for c, fk, p, pk in FOREIGN_KEYS
)


def quality_report_job(spark: SparkSession, tables: dict[str, DataFrame], report_path: str) -> DataFrame:
    """Write the report as a table, then warn on key problems and fail on empty tables.

    The report is complete and written before the gate runs, so a failed gate
    still leaves the full report behind.
    """
    quality.quality_report(tables, {n: key_of(n) for n in tables}).write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    quality.enforce_gate(written.collect())
    return written


def quality_report_job_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    from storecast.session import new_run_dir

    return quality_report_job(spark, _landed(spark, landing, GATED_TABLES), new_run_dir(spark, "quality_report"))
