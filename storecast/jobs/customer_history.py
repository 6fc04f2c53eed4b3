"""Every version of every customer, with the span of time in which it was valid.

A span opens with the extract that brings a version and closes with the extract
that changes or no longer holds it.  Each commit writes the open spans anew and only
adds the spans it has closed, so a run costs as much as there are customers, however
long the history is.  One entry in the commit log publishes both.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.dedup import latest_per_key
from storecast.plans import duckdb_sql as R
from storecast.plans.raw import raw_customers, raw_customers_next
from storecast.session import new_run_dir
from storecast.sinks.versioned import CommitLog, ConcurrentCommitError
from storecast.tables import CUSTOMERS

KEY = "customer_id"
HISTORY = f"{CUSTOMERS.ddl}, valid_from timestamp_ntz, valid_to timestamp_ntz"
OPEN, CLOSED = "open", "closed"


class CustomerHistory:
    """The history under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = f"{root.rstrip('/')}/data"
        self.log = CommitLog(spark, root)

    def _spans(self) -> tuple[DataFrame, DataFrame, int]:
        """Open spans, closed spans and the last committed version."""
        commits = {r["path"]: r["version"] for r in self.log.entries().select("path", "version").collect()}
        if not commits:
            empty = self.spark.createDataFrame([], HISTORY)
            return empty, empty, 0
        stored = self.spark.read.schema(f"{HISTORY}, commit string, part string").parquet(self.data)
        latest = max(commits, key=commits.get)
        opened = stored.where((F.col("commit") == latest) & (F.col("part") == OPEN))
        closed = stored.where(F.col("commit").isin(*commits) & (F.col("part") == CLOSED))
        return opened.drop("commit", "part"), closed.drop("commit", "part"), commits[latest]

    def read(self) -> DataFrame:
        opened, closed, _ = self._spans()
        return opened.unionByName(closed)

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The customers as they were known at a time."""
        at = F.lit(time).cast("timestamp_ntz")
        return self.read().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

    def apply(self, customers: DataFrame, clock: dt.datetime) -> int:
        """Commit the changes that an extract brings at ``clock``; returns the version.

        The extract is first reduced to the latest row of each customer.  An extract
        that changes nothing leaves every span as it was.
        """
        opened, _, version = self._spans()
        names, now = CUSTOMERS.names, F.lit(clock).cast("timestamp_ntz")
        latest = latest_per_key(customers, KEY, "updated_at")
        old = opened.select(F.col(KEY), F.struct(*opened.columns).alias("old"))
        new = latest.select(F.col(KEY), F.struct(*names).alias("new"))
        both = old.join(new, KEY, "full_outer")
        same = F.struct(*[F.col(f"old.{c}") for c in names]).eqNullSafe(F.col("new"))
        kept = F.when(same, F.struct("old.*", F.lit(OPEN).alias("part")))
        closed = [F.col(f"old.{c}") for c in [*names, "valid_from"]] + [now.alias("valid_to"), F.lit(CLOSED).alias("part")]
        ended = F.when(~same & F.col("old").isNotNull(), F.struct(*closed))
        never = F.lit(None).cast("timestamp_ntz").alias("valid_to")
        begun = F.struct("new.*", now.alias("valid_from"), never, F.lit(OPEN).alias("part"))
        begun = F.when(~same & F.col("new").isNotNull(), begun)
        spans = both.select(F.inline(F.array_compact(F.array(kept, ended, begun))))
        commit = uuid.uuid4().hex
        spans.withColumn("commit", F.lit(commit)).write.mode("append").partitionBy("commit", "part").parquet(self.data)
        if self._spans()[2] != version:
            raise ConcurrentCommitError(f"the history moved past version {version} while writing")
        self.log.append(version + 1, commit, None, None)
        return version + 1


# Clocks of the two extracts that the registered job applies.
EXTRACT_CLOCKS = (dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2))


def customer_history_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    history = CustomerHistory(spark, new_run_dir(spark, "customer_history"))
    for read, clock in zip((raw_customers, raw_customers_next), EXTRACT_CLOCKS):
        history.apply(read(spark, landing), clock)
    return history.read()


_LATEST = """
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, address NULLS LAST,
      card_number NULLS LAST, city NULLS LAST, country NULLS LAST, postal_code NULLS LAST, created_at NULLS LAST) AS place
    FROM ({rows}) WHERE customer_id IS NOT NULL) WHERE place = 1"""
_NEXT = """SELECT customer_id, address, card_number, city, country, postal_code,
  CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at FROM customers_next"""
CUSTOMER_HISTORY_SQL = f"""
WITH o AS ({_LATEST.format(rows=R.RAW_CUSTOMERS)}), n AS ({_LATEST.format(rows=_NEXT)}),
same AS (SELECT * FROM o INTERSECT SELECT * FROM n)
SELECT o.*, TIMESTAMP '2025-03-01' AS valid_from,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM same) THEN TIMESTAMP '2025-03-02' END AS valid_to FROM o
UNION ALL
SELECT n.*, TIMESTAMP '2025-03-02', NULL FROM n WHERE customer_id NOT IN (SELECT customer_id FROM same)"""
