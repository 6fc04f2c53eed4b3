"""Source reads with landed tables in the place of the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.sources.jdbc import TableSource, table_ranges
from storecast.sources.landed import read_landed

SCAN_RANGES = 8
STOCK_BY_STORE = """
SELECT i.store_id, s.store_name, COUNT(*) AS items, SUM(i.current_stock) AS stock
FROM inventory i LEFT JOIN stores s ON s.store_id = i.store_id GROUP BY i.store_id, s.store_name"""


def landed_source(spark: SparkSession, landing: str, *tables: str) -> TableSource:
    return TableSource(spark, {t: read_landed(spark, landing, t) for t in tables})


def transactions_in_ranges_from_landing(spark: SparkSession, landing: str, ranges: int = SCAN_RANGES) -> DataFrame:
    """All transactions as the source holds them, and ``range_no``, the key range that delivered each row."""
    source = landed_source(spark, landing, "sale_transactions")
    found = table_ranges(source, "sale_transactions", "transaction_id", ranges)
    return source.read("sale_transactions", found, "range_no")


def stock_by_store_from_landing(spark: SparkSession, landing: str, sql: str = STOCK_BY_STORE) -> DataFrame:
    """Items and stock of each store, counted by a query at the source."""
    return landed_source(spark, landing, "inventory", "stores").query(sql)
