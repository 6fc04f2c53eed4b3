"""Typed catalog tables in namespaces (``staging``, ``raw``, ``analytics``).

Tables are Parquet tables in the session catalog.  Namespaces are created
with an explicit location under the work folder, so nothing is written to the
process's current directory.  Resetting a table drops it and creates it again
empty with the same schema; data files of a managed table are removed by
Spark's own ``DROP TABLE``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storecast.session import work_root
from storecast.sinks.files import clustered

NAMESPACES = ("staging", "raw", "analytics")


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace if missing, located under the work folder.

    The folder is keyed by the application, so a session catalog that forgets
    its tables at exit never meets the folders of an earlier application.
    """
    app = spark.sparkContext.applicationId
    location = f"{work_root(spark)}/storecast/catalog-{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def _ddl(schema: T.StructType, defaults: Mapping[str, str]) -> str:
    columns = []
    for f in schema.fields:
        default = f" DEFAULT {defaults[f.name]}" if f.name in defaults else ""
        columns.append(f"`{f.name}` {f.dataType.simpleString()}{default}")
    return ", ".join(columns)


def create_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    schema: T.StructType,
    replace: bool = False,
    cluster_by: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
) -> str:
    """Create an empty typed table; with ``replace`` an existing one is reset.

    Without ``replace`` an existing table is kept as it is, data included.
    ``defaults`` holds SQL expressions for columns that an insert omits.
    Returns the qualified name.
    """
    ensure_namespace(spark, namespace)
    name = f"`{namespace}`.`{table}`"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    comment = f" COMMENT 'clustered by {', '.join(cluster_by)}'" if cluster_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, defaults or {})}) USING parquet{comment}")
    return f"{namespace}.{table}"


def drop_table(spark: SparkSession, namespace: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")


def insert_by_name(df: DataFrame, qualified_name: str, cluster_by: Sequence[str] = ()) -> None:
    """Append rows to a catalog table, columns matched by name and cast to its types.

    Columns that ``df`` lacks take their defaults, or null.  With ``cluster_by``
    each new file covers a narrow range of these columns.
    """
    spark = df.sparkSession
    given = [f for f in spark.table(qualified_name).schema.fields if f.name in df.columns]
    rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in given])
    if cluster_by:
        rows = clustered(rows, cluster_by)
    names = ", ".join(f"`{f.name}`" for f in given)
    spark.sql(f"INSERT INTO {qualified_name} ({names}) SELECT * FROM {{rows}}", rows=rows)


def replace_table(
    df: DataFrame, namespace: str, table: str, cluster_by: Sequence[str] = (), defaults: Mapping[str, str] | None = None
) -> str:
    """Replace a table as a whole: readers meet the old rows until all new ones are written."""
    spark = df.sparkSession
    new = create_table(spark, namespace, f"{table}__new", df.schema, True, cluster_by, defaults)
    insert_by_name(df, new, cluster_by)
    drop_table(spark, namespace, table)
    spark.sql(f"ALTER TABLE {new} RENAME TO `{namespace}`.`{table}`")
    return f"{namespace}.{table}"
