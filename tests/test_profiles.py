import pytest

from storecast.plans import retention
from storecast.plans.weather import landed_weather


def test_cohorts_have_a_row_for_months_without_buyers(spark):
    rows = [(1, "2024-11-03"), (1, "2025-01-09"), (1, "2025-01-10"), (2, "2024-11-30"), (3, "2025-01-01")]
    rows += [(None, "2025-05-01"), (4, None)]
    sales = spark.createDataFrame(rows, "customer_id long, day string")
    sales = sales.selectExpr("customer_id", "CAST(day AS TIMESTAMP_NTZ) AS created_at")
    got = sorted((str(r.cohort), *r[1:]) for r in retention.customer_retention_by_month(sales).collect())
    november = [("2024-11-01", 0, 2, 2, 1.0), ("2024-11-01", 1, 2, 0, 0.0), ("2024-11-01", 2, 2, 1, 0.5)]
    assert got == [*november, ("2025-01-01", 0, 1, 1, 1.0)]
    assert retention.customer_retention_by_month(sales.limit(0)).count() == 0
