"""Managed tables: typed copies of the landed tables in the catalog.

Every table holds all source rows with all source columns in source order.  Times
become UTC wall clock, money exact decimals, weather codes whole numbers and other
floats doubles.  Tables are clustered as declared, so that filters on these columns
skip files, and each weather location has a table of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.functions.numeric import double_to_money, round_half_away_to_long
from storecast.functions.time import epoch_seconds_to_ntz, to_whole_second_ntz
from storecast.plans.weather import landed_weather, latest_combined_file
from storecast.session import stored
from storecast.sinks.catalog import replace_table
from storecast.sources.landed import read_landed

NAMESPACE = "staging"
# The time of an insert as UTC wall clock, whatever the session's zone.
INSERT_TIME = "convert_timezone('UTC', localtimestamp())"


@dataclass(frozen=True)
class ManagedTable:
    name: str
    source: str
    cluster_by: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)


TABLES = (
    ManagedTable("customers", "customers", ("country",)),
    ManagedTable("stores", "stores"),
    ManagedTable("products", "products", defaults={"created_at": INSERT_TIME, "updated_at": INSERT_TIME}),
    ManagedTable("sales_transactions", "sale_transactions", ("updated_at",)),
    ManagedTable("inventory", "inventory", ("updated_at", "store_id")),
    ManagedTable("sales_manager", "sales_managers"),
)
WEATHER_CLUSTER = ("date",)

MONEY = {"price", "cost", "unit_price"}
INSTANTS = {"created_at", "updated_at", "last_restocked", "date"}
EPOCH_SECONDS = {"sunrise", "sunset"}

DESCRIPTION = (
    "table_name string, position int, column_name string, data_type string, rows bigint, filled bigint, total decimal(38,2)"
)


def managed_column(stored_field: T.StructField) -> Column:
    name, kind = stored_field.name, stored_field.dataType
    value = F.col(f"`{name}`")
    if name in MONEY:
        value = double_to_money(value)
    elif name in INSTANTS:
        value = to_whole_second_ntz(value, kind)
    elif name in EPOCH_SECONDS:
        value = epoch_seconds_to_ntz(value)
    elif name == "weather_code":
        value = round_half_away_to_long(value, kind)
    elif isinstance(kind, T.FloatType):
        value = value.cast("double")
    return value.alias(name)


def managed_rows(source: DataFrame) -> DataFrame:
    """Source rows with the types of managed tables."""
    return source.select(*[managed_column(f) for f in source.schema.fields])


def weather_table(location: str) -> str:
    """Catalog name of a location's table; names that the catalog doesn't take are spelled out in ASCII."""
    plain = re.sub(r"[^a-z0-9_]", lambda c: f"_{ord(c[0]):x}_", location)
    return f"{plain}_weather"


def load_managed_tables(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> dict[str, str]:
    """Replace every managed table by the landed rows; returns catalog names by table name."""
    out = {}
    for table in TABLES:
        rows = managed_rows(read_landed(spark, landing, table.source))
        out[table.name] = replace_table(rows, namespace, table.name, table.cluster_by, table.defaults)
    latest = latest_combined_file(landed_weather(spark, landing)).drop("file_name")
    weather = stored(managed_rows(latest).withColumnRenamed("location", "location_name"), "weather")
    for (location,) in weather.select("location_name").distinct().collect():
        rows = weather.where(F.col("location_name") == location)
        out[f"{location}_weather"] = replace_table(rows, namespace, weather_table(location), WEATHER_CLUSTER)
    return out


def describe_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Type, rows, non-null values and, for decimals, total of every column; one pass over each table."""
    described = []
    for name, qualified in tables.items():
        table = spark.table(qualified)
        measures = [F.count("*")]
        for f in table.schema.fields:
            is_sum = isinstance(f.dataType, T.DecimalType)
            measures += [F.count(f.name), F.sum(f.name).cast("decimal(38,2)") if is_sum else F.lit(None)]
        rows, *found = table.agg(*[m.alias(f"m{i}") for i, m in enumerate(measures)]).first()
        for i, f in enumerate(table.schema.fields):
            described.append((name, i + 1, f.name, f.dataType.simpleString().upper(), rows, *found[2 * i : 2 * i + 2]))
    return spark.createDataFrame(described, DESCRIPTION)


def managed_tables_load_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return describe_tables(spark, load_managed_tables(spark, landing))


def managed_row_counts_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of every managed table after it was created anew and filled."""
    tables = load_managed_tables(spark, landing, "raw")
    return describe_tables(spark, tables).select(F.concat(F.lit("raw."), "table_name").alias("table_name"), "rows").distinct()


MANAGED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw.{t.name}' AS table_name, count(*) AS rows FROM {t.source}" for t in TABLES
) + """
UNION ALL
SELECT 'raw.' || location || '_weather', count(*) FROM weather_daily
WHERE file_name = (SELECT max(file_name) FROM weather_daily WHERE file_name LIKE 'all\\_weather\\_data\\_%' ESCAPE '\\')
GROUP BY location"""
