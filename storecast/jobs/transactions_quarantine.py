"""Transactions that keep the declared keys, and those that don't.

Every transaction is kept.  Clean ones form one table; the others go to a
quarantine together with the keys they break, so that a later extract or a
correction at the source can settle them.  One commit publishes both tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.operators.dedup import with_superseded
from storecast.operators.joins import with_match
from storecast.plans import duckdb_sql as R
from storecast.plans.raw import raw_sales_transactions
from storecast.session import new_run_dir
from storecast.sinks.versioned import VersionedTable
from storecast.sources.landed import read_landed
from storecast.tables import SALES_TRANSACTIONS

KEY = "transaction_id"
# Foreign keys in the order in which broken ones are named; a parent has the same column as its key.
PARENTS = {"store_id": "stores", "customer_id": "customers", "product_id": "products"}
CLEAN, QUARANTINED = "clean", "quarantine"
# Parts into which the rows of a repeated id are divided before they are compared.
SPREAD = 64


def with_broken_keys(transactions: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """All rows with ``broken``, the names of the keys they break, joined by commas.

    ``transaction_id`` is broken if it is null or if another row of the id is the
    current one; a foreign key if it is set and no parent has it.
    """
    ids = transactions.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1").select(KEY)
    rows = transactions.withColumn("_task", F.spark_partition_id() % SPREAD)
    for column in PARENTS:
        rows = with_match(rows, column, parents[column].select(column), f"_has_{column}")
    rows = with_match(rows, KEY, ids, "_repeated")
    # Only ids with several rows are shuffled.
    once = rows.where(~F.col("_repeated")).withColumn("_superseded", F.col(KEY).isNull())
    several = with_superseded(rows.where("_repeated"), KEY, "updated_at", "_superseded", "_task")
    broken = [F.when(F.col("_superseded"), KEY)]
    broken += [F.when(F.col(c).isNotNull() & ~F.col(f"_has_{c}"), c) for c in PARENTS]
    return once.unionByName(several).select(*transactions.columns, F.concat_ws(",", *broken).alias("broken"))


class TransactionsQuarantine:
    """The two tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = T.StructType.fromDDL(f"{SALES_TRANSACTIONS.ddl}, broken string, part string")
        self.table = VersionedTable(spark, root, schema, partition_by=["part"])

    def run(self, transactions: DataFrame, parents: Mapping[str, DataFrame]) -> int:
        """Sort all transactions into both tables, replacing what they held; returns the version."""
        part = F.when(F.col("broken") == "", CLEAN).otherwise(QUARANTINED)
        return self.table.commit(with_broken_keys(transactions, parents).withColumn("part", part))

    def read(self) -> DataFrame:
        return self.table.read().drop("part")

    def clean(self) -> DataFrame:
        return self.table.read().where(F.col("part") == CLEAN).drop("broken", "part")

    def quarantined(self) -> DataFrame:
        return self.table.read().where(F.col("part") == QUARANTINED).drop("part")


def transactions_quarantine_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    job = TransactionsQuarantine(spark, new_run_dir(spark, "transactions_quarantine"))
    job.run(raw_sales_transactions(spark, landing), {c: read_landed(spark, landing, t) for c, t in PARENTS.items()})
    return job.read()


_ORPHAN = "CASE WHEN t.{c} IS NOT NULL AND t.{c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL) THEN '{c}' END"
TRANSACTIONS_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, store_id NULLS LAST, customer_id NULLS LAST,
      product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, payment_method NULLS LAST,
      sales_channel NULLS LAST, created_at NULLS LAST) AS place
  FROM ({R.RAW_SALES_TRANSACTIONS}))
SELECT * EXCLUDE (place), concat_ws(',',
  CASE WHEN transaction_id IS NULL OR place > 1 THEN 'transaction_id' END,
  {", ".join(_ORPHAN.format(c=c, p=p) for c, p in PARENTS.items())}) AS broken
FROM t"""
