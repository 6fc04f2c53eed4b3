"""What each customer has bought: how often, for how much, where, and when first and last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.numeric import double_to_money
from storecast.plans.sales import (
    CUSTOMER_LATEST_STATE_SQL,
    TRANSACTIONS_DEDUP_SQL,
    customer_latest_state_from_landing,
    transactions_dedup_from_landing,
)


def customer_sales_profile(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per customer, also without sales; both inputs hold current rows only.

    Sales are summed up before they meet the customers, so a customer with very many
    sales, and the guests without an id, cost one row per task.
    """
    sold = F.col("quantity") * double_to_money(F.col("unit_price"))
    sales = transactions.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.sum(sold).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("store_id").alias("stores"),
        F.to_date(F.min("created_at")).alias("first_day"),
        F.to_date(F.max("created_at")).alias("last_day"),
    )
    joined = customers.select("customer_id").join(sales, "customer_id", "left")
    return joined.fillna(0, ["transactions", "stores"])


def customer_sales_profile_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return customer_sales_profile(
        customer_latest_state_from_landing(spark, landing), transactions_dedup_from_landing(spark, landing)
    )


CUSTOMER_SALES_PROFILE_SQL = f"""
SELECT c.customer_id, count(t.transaction_id) AS transactions,
       CAST(sum(CAST(t.quantity AS DECIMAL(9,0)) * CAST(CAST(t.unit_price AS VARCHAR) AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT t.store_id) AS stores, CAST(min(t.created_at) AS DATE) AS first_day, CAST(max(t.created_at) AS DATE) AS last_day
FROM ({CUSTOMER_LATEST_STATE_SQL}) c LEFT JOIN ({TRANSACTIONS_DEDUP_SQL}) t ON t.customer_id = c.customer_id
GROUP BY c.customer_id"""
