import pytest

from storecast.plans import quality as Q
from storecast.plans import sales as S
from tests.conftest import assert_same_rows, data_dir, duck, scales

CASES = [
    (Q.row_count_from_landing, Q.ROW_COUNT_SQL, None),
    (Q.null_key_count_from_landing, Q.NULL_KEY_COUNT_SQL, None),
    (Q.duplicate_key_count_from_landing, Q.DUPLICATE_KEY_COUNT_SQL, None),
    (Q.quality_report_from_landing, Q.QUALITY_REPORT_SQL, None),
    (Q.foreign_key_orphans_from_landing, Q.FOREIGN_KEY_ORPHANS_SQL, None),
    (S.transactions_dedup_from_landing, S.TRANSACTIONS_DEDUP_SQL, None),
    (S.customer_latest_state_from_landing, S.CUSTOMER_LATEST_STATE_SQL, None),
    (S.sales_by_channel_month_from_landing, S.SALES_BY_CHANNEL_MONTH_SQL, 6),
    (S.inventory_reorder_alerts_from_landing, S.INVENTORY_REORDER_ALERTS_SQL, None),
    (S.product_margin_by_category_from_landing, S.PRODUCT_MARGIN_BY_CATEGORY_SQL, 6),
    (S.snapshot_diff_from_landing, S.SNAPSHOT_DIFF_SQL, None),
    (S.daily_store_sales_weather_from_landing, S.DAILY_STORE_SALES_WEATHER_SQL, 6),
    (S.transactions_dedup_report_from_landing, S.TRANSACTIONS_DEDUP_REPORT_SQL, None),
    (S.late_updates_by_store_from_landing, S.LATE_UPDATES_BY_STORE_SQL, 9),
    (S.revenue_by_weather_condition_from_landing, S.REVENUE_BY_WEATHER_CONDITION_SQL, 6),
]


@pytest.mark.parametrize("scale", scales("sf0.001", "sf0.01", "odd"))
@pytest.mark.parametrize("query, sql, digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql, digits):
    df = query(spark, data_dir(scale))
    assert_same_rows(df, duck(scale).execute(sql).fetchall(), digits)


def test_approx_customers_within_five_percent(spark):
    got = {r[0]: r[1] for r in Q.approx_distinct_customers_per_store_from_landing(spark, data_dir("sf0.01")).collect()}
    exact = dict(
        duck("sf0.01").execute(
            "SELECT store_id, count(DISTINCT customer_id) FROM sale_transactions WHERE store_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_keys_within_two_percent(spark):
    rows = Q.approx_key_cardinality_from_landing(spark, data_dir("sf0.01")).collect()
    con = duck("sf0.01")
    for r in rows:
        key = Q.CHECKED_TABLES[r["table_name"]]
        n, exact = con.execute(f"SELECT count(*), count(DISTINCT {key}) FROM {r['table_name']}").fetchall()[0]
        assert r["row_count"] == n
        assert abs(r["approx_keys"] - exact) <= 0.02 * exact


def test_dedup_uses_partial_group_limit(spark):
    plan = S.transactions_dedup_from_landing(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_quality_gate_writes_report_then_raises(spark, scratch):
    from storecast.operators.quality import QualityGateError

    tables = {
        "stores": spark.createDataFrame([(1,), (1,), (2,), (None,)], "store_id long"),
        "inventory": spark.createDataFrame([], "inventory_id long"),
        "widgets": spark.createDataFrame([(5,)], "id long"),
    }
    with pytest.raises(QualityGateError, match="inventory"):
        Q.quality_report_job(spark, tables, scratch + "/report")
    report = {r["table"]: tuple(r)[1:] for r in spark.read.parquet(scratch + "/report").collect()}
    assert report == {
        "stores": ("passed", 4, 1, 2),
        "inventory": ("failed", 0, 0, 0),
        "widgets": ("passed", 1, 0, 0),
    }
