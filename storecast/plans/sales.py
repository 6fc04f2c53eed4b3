"""Sales and inventory reports over the typed raw tables.

Reports that count sales start from the deduplicated transactions: one current
row per transaction id.  Aggregates use Spark's partial aggregation, so skewed
stores and products are combined on each partition before any shuffle; the
lookup sides (stores, products, one weather run) are joined by size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.dedup import latest_per_key
from storecast.operators.diff import snapshot_diff
from storecast.operators.joins import join_small_side
from storecast.plans import duckdb_sql as R
from storecast.plans.raw import (
    raw_customers,
    raw_customers_next,
    raw_inventory,
    raw_products,
    raw_sales_transactions,
    raw_stores,
)
from storecast.plans.weather import LATEST_WEATHER_RUN_SQL, landed_weather, latest_weather_run


def transactions_dedup(raw_transactions: DataFrame) -> DataFrame:
    """One current row per transaction id (latest ``updated_at``)."""
    return latest_per_key(raw_transactions, "transaction_id", "updated_at")


def customer_latest_state(raw_customer_rows: DataFrame) -> DataFrame:
    """One current row per customer id (latest ``updated_at``)."""
    return latest_per_key(raw_customer_rows, "customer_id", "updated_at")


def _revenue_terms() -> F.Column:
    q, p = F.col("quantity"), F.col("unit_price")
    return F.when(q.isNotNull() & p.isNotNull(), q * p)


def _normal_text(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def daily_store_sales(current: DataFrame) -> DataFrame:
    """Transactions and revenue per store and calendar day of ``created_at``."""
    return (
        current.where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.to_date("created_at").alias("day"))
        .agg(F.count("*").alias("transactions"), F.sum(_revenue_terms()).alias("revenue"))
    )


def store_locations(stores: DataFrame) -> DataFrame:
    """Weather location of each store: its latest city, normalised."""
    latest = latest_per_key(stores, "store_id", "updated_at")
    loc = F.regexp_replace(F.lower(F.trim(F.col("city"))), " ", "_")
    return latest.select("store_id", loc.alias("location"))


def store_day_weather(stores: DataFrame, latest_run: DataFrame) -> DataFrame:
    """``store_id, day, location, temperature_2m_mean, weather_code`` per store and weather day.

    Stores are matched to the weather of their city; the weather side (one run,
    a few hundred days per location) is the broadcast candidate, so a city with
    many stores does not pile up in one task.
    """
    weather = latest_run.select(
        F.col("location_name").alias("location"),
        F.to_date("date_col").alias("day"),
        "temperature_2m_mean",
        "weather_code",
    )
    return join_small_side(store_locations(stores), weather, ["location"], "inner")


def daily_store_sales_weather(current: DataFrame, stores: DataFrame, latest_run: DataFrame) -> DataFrame:
    """Daily sales per store next to the weather of the store's city that day.

    Sales are aggregated to one row per store and day before any join, so the
    join matches unique keys on both sides and no store can skew it.
    """
    sales = daily_store_sales(current)
    lookup = store_day_weather(stores, latest_run)
    return sales.join(lookup, ["store_id", "day"], "left").select(
        "store_id", "day", "transactions", "revenue", "location", "temperature_2m_mean", "weather_code"
    )


def product_margin_by_category(current: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per normalised category.

    Sales are first reduced to one row per product (partial aggregation
    absorbs best-selling products), then matched to each product's latest
    category and cost on unique keys, then summed per category.
    """
    ties = ["cost"] + [c for c in products.columns if c not in ("product_id", "updated_at", "cost")]
    latest = latest_per_key(products, "product_id", "updated_at", ties).select(
        "product_id", _normal_text("category").alias("category"), "cost"
    )
    q, p = F.col("quantity"), F.col("unit_price")
    per_product = (
        current.where(q.isNotNull() & p.isNotNull())
        .groupBy("product_id")
        .agg(F.sum(q).alias("_units"), F.sum(q * p).alias("_revenue"))
    )
    rows = per_product.join(latest, "product_id", "inner")
    c = F.col("cost")
    cost_total = F.when(c.isNotNull(), c * F.col("_units"))
    return rows.groupBy("category").agg(
        F.sum("_units").alias("units"),
        F.sum("_revenue").alias("revenue"),
        F.sum(cost_total).alias("cost_total"),
        (F.sum(F.when(c.isNotNull(), F.col("_revenue"))) - F.sum(cost_total)).alias("margin"),
    )


def sales_by_channel_month(current: DataFrame) -> DataFrame:
    return current.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("month"),
        _normal_text("sales_channel").alias("channel"),
        _normal_text("payment_method").alias("payment"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(_revenue_terms()).alias("revenue"),
    )


def inventory_reorder_alerts(inventory: DataFrame) -> DataFrame:
    s, r = F.col("current_stock"), F.col("reorder_level")
    return inventory.where(s.isNotNull() & r.isNotNull() & (s <= r)).select(
        "inventory_id", "store_id", "product_id", "current_stock", "reorder_level", "max_stock",
        (F.col("max_stock") - s).alias("reorder_quantity"),
    )


def transactions_dedup_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return transactions_dedup(raw_sales_transactions(spark, landing))


def customer_latest_state_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return customer_latest_state(raw_customers(spark, landing))


def snapshot_diff_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    old = customer_latest_state(raw_customers(spark, landing))
    new = customer_latest_state(raw_customers_next(spark, landing))
    return snapshot_diff(old, new, "customer_id")


def daily_store_sales_weather_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return daily_store_sales_weather(
        transactions_dedup(raw_sales_transactions(spark, landing)),
        raw_stores(spark, landing),
        latest_weather_run(landed_weather(spark, landing)),
    )


def product_margin_by_category_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return product_margin_by_category(
        transactions_dedup(raw_sales_transactions(spark, landing)), raw_products(spark, landing)
    )


def sales_by_channel_month_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return sales_by_channel_month(transactions_dedup(raw_sales_transactions(spark, landing)))


def inventory_reorder_alerts_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return inventory_reorder_alerts(raw_inventory(spark, landing))


_TX_ORDER = (
    "updated_at DESC NULLS LAST, store_id NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, "
    "quantity NULLS LAST, unit_price NULLS LAST, payment_method NULLS LAST, sales_channel NULLS LAST, "
    "created_at NULLS LAST"
)
TRANSACTIONS_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_TX_ORDER}) AS rn
  FROM ({R.RAW_SALES_TRANSACTIONS}) t WHERE transaction_id IS NOT NULL)
WHERE rn = 1"""

CUSTOMER_LATEST_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
    address NULLS LAST, card_number NULLS LAST, city NULLS LAST, country NULLS LAST,
    postal_code NULLS LAST, created_at NULLS LAST) AS rn
  FROM ({R.RAW_CUSTOMERS}) c WHERE customer_id IS NOT NULL)
WHERE rn = 1"""

SALES_BY_CHANNEL_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lower(trim(sales_channel)) AS channel,
       lower(trim(payment_method)) AS payment, count(*) AS transactions, sum(quantity) AS units,
       sum(quantity * unit_price) AS revenue
FROM ({TRANSACTIONS_DEDUP_SQL}) d
GROUP BY ALL"""

INVENTORY_REORDER_ALERTS_SQL = f"""
SELECT inventory_id, store_id, product_id, current_stock, reorder_level, max_stock,
       max_stock - current_stock AS reorder_quantity
FROM ({R.RAW_INVENTORY}) i
WHERE current_stock IS NOT NULL AND reorder_level IS NOT NULL AND current_stock <= reorder_level"""

PRODUCT_MARGIN_BY_CATEGORY_SQL = f"""
WITH p AS (
  SELECT product_id, lower(trim(category)) AS category, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, cost NULLS LAST,
      product_name NULLS LAST, sku NULLS LAST, category NULLS LAST, price NULLS LAST, created_at NULLS LAST) AS rn
    FROM ({R.RAW_PRODUCTS}) x WHERE product_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT * FROM ({TRANSACTIONS_DEDUP_SQL}) d WHERE quantity IS NOT NULL AND unit_price IS NOT NULL)
SELECT p.category, sum(s.quantity) AS units, sum(s.quantity * s.unit_price) AS revenue,
       sum(s.quantity * p.cost) AS cost_total,
       sum(CASE WHEN p.cost IS NOT NULL THEN s.quantity * s.unit_price END) - sum(s.quantity * p.cost) AS margin
FROM s JOIN p USING (product_id)
GROUP BY p.category"""

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({CUSTOMER_LATEST_STATE_SQL}),
n AS ({CUSTOMER_LATEST_STATE_SQL.replace(R.RAW_CUSTOMERS, '''
  SELECT customer_id, address, card_number, city, country, postal_code,
         CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM customers_next''')})
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
   OR o.address IS DISTINCT FROM n.address OR o.card_number IS DISTINCT FROM n.card_number
   OR o.city IS DISTINCT FROM n.city OR o.country IS DISTINCT FROM n.country
   OR o.postal_code IS DISTINCT FROM n.postal_code OR o.created_at IS DISTINCT FROM n.created_at
   OR o.updated_at IS DISTINCT FROM n.updated_at"""

DAILY_STORE_SALES_WEATHER_SQL = f"""
WITH s AS (
  SELECT store_id, CAST(created_at AS DATE) AS day, count(*) AS transactions,
         sum(quantity * unit_price) AS revenue
  FROM ({TRANSACTIONS_DEDUP_SQL}) d WHERE store_id IS NOT NULL GROUP BY ALL),
st AS (
  SELECT store_id, replace(lower(trim(city)), ' ', '_') AS location FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC NULLS LAST,
      store_name NULLS LAST, city NULLS LAST, country NULLS LAST, latitude NULLS LAST,
      longitude NULLS LAST, created_at NULLS LAST) AS rn
    FROM ({R.RAW_STORES}) x WHERE store_id IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT location_name AS location, CAST(date_col AS DATE) AS day, temperature_2m_mean, weather_code
  FROM ({LATEST_WEATHER_RUN_SQL}))
SELECT s.store_id, s.day, s.transactions, s.revenue, w.location, w.temperature_2m_mean, w.weather_code
FROM s LEFT JOIN st USING (store_id) LEFT JOIN w ON w.location = st.location AND w.day = s.day"""


def transactions_dedup_report_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Rows read, null-key rows dropped, superseded rows dropped and rows kept."""
    from storecast.operators.dedup import dedup_report

    return dedup_report(raw_sales_transactions(spark, landing), "transaction_id")


TRANSACTIONS_DEDUP_REPORT_SQL = """
SELECT count(*) AS input_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_key_rows,
       count(*) - count(*) FILTER (WHERE transaction_id IS NULL) - count(DISTINCT transaction_id) AS superseded_rows,
       count(DISTINCT transaction_id) AS kept_rows
FROM sale_transactions"""


# An update this many days after creation counts as a late correction.
LATE_UPDATE_DAYS = 30


def late_updates_by_store(current: DataFrame, days: int = LATE_UPDATE_DAYS) -> DataFrame:
    """Per store: current transactions, how many were updated ``days`` or more after creation, and the share."""
    lag = F.timestamp_diff("SECOND", F.col("created_at"), F.col("updated_at"))
    late = F.count_if(lag >= F.lit(days * 86400))
    return (
        current.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count("*").alias("transactions"), late.alias("late_transactions"))
        .withColumn("late_share", F.col("late_transactions") / F.col("transactions"))
    )


def late_updates_by_store_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return late_updates_by_store(transactions_dedup(raw_sales_transactions(spark, landing)))


LATE_UPDATES_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS transactions,
       count(*) FILTER (WHERE epoch(updated_at) - epoch(created_at) >= {LATE_UPDATE_DAYS * 86400}) AS late_transactions,
       count(*) FILTER (WHERE epoch(updated_at) - epoch(created_at) >= {LATE_UPDATE_DAYS * 86400}) / count(*) AS late_share
FROM ({TRANSACTIONS_DEDUP_SQL}) d WHERE store_id IS NOT NULL GROUP BY store_id"""


# Weather codes from this value up mean drizzle, rain, snow or storms.
WET_WEATHER_CODE = 51


def revenue_by_weather_condition(store_days: DataFrame) -> DataFrame:
    """Per city and weather condition: store-days, transactions, revenue and mean daily revenue.

    Store-days without weather are left out.  The condition is ``wet`` for a
    code of 51 or more, ``dry`` below, and ``unknown`` for a missing (NaN) code.
    """
    code = F.col("weather_code")
    condition = (
        F.when(F.isnan(code) | code.isNull(), F.lit("unknown"))
        .when(code >= WET_WEATHER_CODE, F.lit("wet"))
        .otherwise(F.lit("dry"))
    )
    return (
        store_days.where(F.col("location").isNotNull())
        .groupBy("location", condition.alias("condition"))
        .agg(
            F.count("*").alias("store_days"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
            F.avg("revenue").alias("mean_daily_revenue"),
        )
    )


def revenue_by_weather_condition_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return revenue_by_weather_condition(daily_store_sales_weather_from_landing(spark, landing))


REVENUE_BY_WEATHER_CONDITION_SQL = f"""
SELECT location,
       CASE WHEN NOT {R.not_nan('weather_code')} OR weather_code IS NULL THEN 'unknown'
            WHEN weather_code >= {WET_WEATHER_CODE} THEN 'wet' ELSE 'dry' END AS condition,
       count(*) AS store_days, sum(transactions) AS transactions, sum(revenue) AS revenue,
       avg(revenue) AS mean_daily_revenue
FROM ({DAILY_STORE_SALES_WEATHER_SQL}) x
WHERE location IS NOT NULL
GROUP BY ALL"""
