"""The typed raw tables over landed retail snapshots.

Each raw table reads one landed snapshot through its declaration in
:mod:`storecast.tables`: text is kept exactly, repeated rows and null keys are
kept, and epoch-nanosecond times become whole-second wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.sources.external import external_table
from storecast.sources.landed import read_landed
from storecast.tables import CUSTOMERS, INVENTORY, MANAGERS, PRODUCTS, SALES_TRANSACTIONS, STORES, TableSpec


def raw_table(spark: SparkSession, landing: str, spec: TableSpec) -> DataFrame:
    return external_table(read_landed(spark, landing, spec.name), spec)


def raw_customers(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, CUSTOMERS)


def raw_sales_transactions(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, SALES_TRANSACTIONS)


def raw_stores(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, STORES)


def raw_inventory(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, INVENTORY)


def raw_products(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, PRODUCTS)


def raw_managers(spark: SparkSession, landing: str) -> DataFrame:
    return raw_table(spark, landing, MANAGERS)


def raw_customers_next(spark: SparkSession, landing: str) -> DataFrame:
    """The next customers extract, typed like the first one."""
    return external_table(read_landed(spark, landing, "customers_next"), CUSTOMERS)
