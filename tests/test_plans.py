"""Plan checks: filters reach the Parquet scan and unused columns are never read."""

import re

from storecast.plans.customer_weather import customer_weather_city_from_landing
from storecast.plans.weather import filter_by_coordinates_from_landing
from tests.conftest import data_dir


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_coordinates_are_pushed_to_the_scan(spark):
    plan = _formatted(filter_by_coordinates_from_landing(spark, data_dir()))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(latitude,52.52)" in pushed and "EqualTo(longitude,13.41)" in pushed


def test_city_view_reads_only_needed_columns(spark):
    plan = _formatted(customer_weather_city_from_landing(spark, data_dir()))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    customers = [s for s in schemas if "customer_id" in s][0]
    assert "address" not in customers and "created_at" not in customers
    weather = [s for s in schemas if "file_name" in s][0]
    assert "sunrise" not in weather and "sunset" not in weather
