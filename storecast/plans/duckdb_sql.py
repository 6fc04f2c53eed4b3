"""SQL fragments (DuckDB dialect) shared by the plans' SQL statements.

Each plan module states its result once more as plain SQL, over the landed
tables registered as views under their own names.  The tests run that SQL in
DuckDB and compare it with the Spark plan.  These fragments are the typed raw
tables written as SQL.
"""

# Epoch nanoseconds to whole-second wall clock, half away from zero.
NANOS_TO_TS = (
    "make_timestamp(CAST((CASE WHEN {x} >= 0 THEN ({x}::HUGEINT + 500000000) // 1000000000 "
    "ELSE -((-{x}::HUGEINT + 500000000) // 1000000000) END) * 1000000 AS BIGINT))"
)
# Epoch seconds to wall clock.
SECONDS_TO_TS = "make_timestamp(CAST({x} AS BIGINT) * 1000000)"


# True for a number that is not NaN (by its text, which also catches NaN payloads).
NOT_NAN = "lower(CAST({x} AS VARCHAR)) NOT LIKE '%nan%'"


def not_nan(x: str) -> str:
    return NOT_NAN.format(x=x)


def nanos_ts(x: str) -> str:
    return NANOS_TO_TS.format(x=x)


def seconds_ts(x: str) -> str:
    return SECONDS_TO_TS.format(x=x)


RAW_CUSTOMERS = f"""
SELECT customer_id, address, card_number, city, country, postal_code,
       {nanos_ts('created_at')} AS created_at, {nanos_ts('updated_at')} AS updated_at
FROM customers"""

RAW_WEATHER = f"""
SELECT {nanos_ts('date')} AS date_col, latitude, longitude, location AS location_name,
       {seconds_ts('sunset')} AS sunset, {seconds_ts('sunrise')} AS sunrise,
       CAST(sunshine_duration AS DOUBLE) AS sunshine_duration,
       CAST(temperature_2m_mean AS DOUBLE) AS temperature_2m_mean,
       CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
       CAST(temperature_2m_min AS DOUBLE) AS temperature_2m_min,
       CAST(weather_code AS DOUBLE) AS weather_code
FROM weather_daily
WHERE regexp_full_match(file_name, '.*all_weather.*\\.parquet')"""

RAW_SALES_TRANSACTIONS = f"""
SELECT transaction_id, store_id, customer_id, product_id, quantity, unit_price,
       payment_method, sales_channel,
       {nanos_ts('created_at')} AS created_at, {nanos_ts('updated_at')} AS updated_at
FROM sale_transactions"""

RAW_STORES = f"""
SELECT store_id, store_name, city, country, latitude, longitude,
       {nanos_ts('created_at')} AS created_at, {nanos_ts('updated_at')} AS updated_at
FROM stores"""

RAW_INVENTORY = f"""
SELECT inventory_id, product_id, store_id, current_stock, max_stock, reorder_level,
       {nanos_ts('last_restocked')} AS last_restocked,
       {nanos_ts('created_at')} AS created_at, {nanos_ts('updated_at')} AS updated_at
FROM inventory"""

RAW_PRODUCTS = f"""
SELECT product_id, product_name, sku, category, price, cost,
       {nanos_ts('created_at')} AS created_at, {nanos_ts('updated_at')} AS updated_at
FROM products"""

RAW_MANAGERS = "SELECT manager_id, manager_name, location, store_id FROM sales_managers"
