"""How many customers of each month's newcomers buy again in each later month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans.sales import TRANSACTIONS_DEDUP_SQL, transactions_dedup_from_landing


def customer_retention_by_month(transactions: DataFrame) -> DataFrame:
    """One row per cohort and month since, up to the last month with a sale; expects current rows only.

    A customer's cohort is the month of the first purchase.  Only the set of months in which a
    customer bought is shuffled, so one with very many purchases costs one row per task.  Sales
    without customer or time are left out.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    sales = transactions.where("customer_id IS NOT NULL AND created_at IS NOT NULL").select("customer_id", month)
    months = sales.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    counts = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = counts.groupBy("cohort", "month").agg(F.count("*").alias("buyers"))

    by_month = F.map_from_entries(F.collect_list(F.struct("month", "buyers"))).alias("by_month")
    until = F.sequence("cohort", sales.agg(F.max("month")).scalar())
    rows = counts.groupBy("cohort").agg(by_month).select("cohort", "by_month", F.explode(until).alias("month"))
    size = F.try_element_at("by_month", F.col("cohort"))
    buyers = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0).cast("long"))
    return rows.select(
        F.expr("make_date(int(cohort div 12), cohort % 12 + 1, 1)").alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        size.alias("cohort_size"),
        buyers.alias("buyers"),
        (buyers / size).alias("share"),
    )


def customer_retention_by_month_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return customer_retention_by_month(transactions_dedup_from_landing(spark, landing))


CUSTOMER_RETENTION_BY_MONTH_SQL = f"""
WITH sales AS (SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM ({TRANSACTIONS_DEDUP_SQL})
               WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
     members AS (SELECT customer_id, min(month) AS cohort FROM sales GROUP BY customer_id),
     grid AS (SELECT cohort, count(*) AS cohort_size,
                     unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM sales)) + 1)) AS months_later
              FROM members GROUP BY cohort),
     active AS (SELECT cohort, date_diff('month', cohort, month) AS months_later, count(DISTINCT customer_id) AS buyers
                FROM sales JOIN members USING (customer_id) GROUP BY ALL)
SELECT cohort, CAST(months_later AS INTEGER) AS months_later, cohort_size, coalesce(buyers, 0) AS buyers,
       coalesce(buyers, 0) / cohort_size AS share
FROM grid LEFT JOIN active USING (cohort, months_later)"""
