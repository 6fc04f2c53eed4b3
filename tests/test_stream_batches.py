import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from storecast.jobs.customer_weather_cdc import CustomerWeatherCdc, latest_combined_run
from storecast.plans.raw import raw_customers
from storecast.plans.weather import landed_weather
from storecast.streaming.customer_cdc_stream import CLOCK_COLUMN, merge_extract_batch
from storecast.streaming.store_revenue_stream import (
    DELTA_SCHEMA,
    TX_SCHEMA,
    add_transactions,
    daily_revenue,
    daily_table,
    fold_deltas,
    rank_key,
    record_changes,
    winner_changes,
)
from tests.conftest import data_dir


def test_retried_cdc_batch_is_applied_once(spark, scratch):
    job = CustomerWeatherCdc(spark, scratch + "/cdc")
    weather = latest_combined_run(landed_weather(spark, data_dir()))
    batch = raw_customers(spark, data_dir()).withColumn(CLOCK_COLUMN, F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz"))
    merge_extract_batch(job, weather, batch, 7)
    merge_extract_batch(job, weather, batch, 7)
    assert job.table.current_version() == 1
    merge_extract_batch(job, weather, batch, 8)
    assert job.table.current_version() == 2


def test_retried_revenue_batch_is_folded_once(spark, scratch):
    daily = daily_table(spark, scratch + "/daily")
    deltas = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1, Decimal(5), 1), (1, dt.date(2024, 1, 1), 1, Decimal(2), 1), (2, None, 1, Decimal(0), 0)],
        DELTA_SCHEMA,
    )
    fold_deltas(daily, deltas, "epoch-0")
    fold_deltas(daily, deltas, "epoch-0")
    rows = sorted((tuple(r) for r in daily_revenue(daily).collect()), key=repr)
    assert rows == [(1, dt.date(2024, 1, 1), 2, 7.0), (2, None, 1, None)]
    retract = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), -1, Decimal(-2), -1), (2, None, -1, Decimal(0), 0)], DELTA_SCHEMA
    )
    fold_deltas(daily, retract, "epoch-1")
    assert [tuple(r) for r in daily_revenue(daily).collect()] == [(1, dt.date(2024, 1, 1), 1, 5.0)]


def _transactions(spark, *rows):
    """Rows of ``id, store, quantity, price, updated day``, all created on one day."""
    created = dt.datetime(2024, 1, 1, 12)
    full = [(i, s, 1, 1, q, p, "card", "web", created, d and dt.datetime(2024, 2, d)) for i, s, q, p, d in rows]
    return spark.createDataFrame(full, TX_SCHEMA)


def test_late_versions_replace_earlier_rows_in_any_order(spark, scratch):
    daily = daily_table(spark, scratch + "/daily")
    day = dt.date(2024, 1, 1)
    add_transactions(daily, _transactions(spark, (1, 7, 2, 5.0, 3), (1, 7, 1, 5.0, 2), (2, 7, 1, 1.5, None), (None, 7, 1, 9.0, 1)), "a")
    assert [tuple(r) for r in daily_revenue(daily).collect()] == [(7, day, 2, 11.5)]
    # An older version and an exact copy change nothing; a newer one moves transaction 1 to another store.
    add_transactions(daily, _transactions(spark, (1, 7, 9, 9.0, 1), (2, 7, 1, 1.5, None)), "b")
    assert [tuple(r) for r in daily_revenue(daily).collect()] == [(7, day, 2, 11.5)]
    add_transactions(daily, _transactions(spark, (1, 8, None, 5.0, 4)), "c")
    assert sorted(tuple(r) for r in daily_revenue(daily).collect()) == [(7, day, 1, 1.5), (8, day, 1, None)]
    add_transactions(daily, _transactions(spark, (1, None, 1, 5.0, 5)), "d")
    assert [tuple(r) for r in daily_revenue(daily).collect()] == [(7, day, 1, 1.5)]


def test_batch_stopped_between_its_two_commits_is_counted_once(spark, scratch):
    daily = daily_table(spark, scratch + "/daily")
    batch = _transactions(spark, (1, 7, 2, 5.0, 3))
    record_changes(daily, batch, "a")
    add_transactions(daily, batch, "a")
    add_transactions(daily, batch, "a")
    assert [tuple(r) for r in daily_revenue(daily).collect()] == [(7, dt.date(2024, 1, 1), 1, 10.0)]


def test_winners_are_found_without_python_and_follow_the_rule(spark):
    rows = _transactions(spark, (1, 7, 2, 5.0, 3), (1, None, 2, 5.0, 3), (1, 6, None, 5.0, 3), (1, 6, 3, 5.0, 3), (1, 1, 1, 1.0, None))
    changes = winner_changes(rows, rows.limit(0))
    assert [tuple(r)[:-1] for r in changes.collect()] == [tuple(min((r.asDict() for r in rows.collect()), key=rank_key).values())]
    stream = spark.range(1).selectExpr("id AS transaction_id", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in TX_SCHEMA.fields[1:]])
    plan = winner_changes(stream, stream)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
