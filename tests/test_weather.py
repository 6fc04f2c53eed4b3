import pytest

from storecast.plans import weather as W
from tests.conftest import assert_same_rows, data_dir, duck, scales

CASES = [
    (W.raw_weather_from_landing, W.RAW_WEATHER_SQL, None),
    (W.filter_by_coordinates_from_landing, W.FILTER_BY_COORDINATES_SQL, None),
    (W.weather_run_completeness_from_landing, W.WEATHER_RUN_COMPLETENESS_SQL, None),
    (W.latest_weather_run_from_landing, W.LATEST_WEATHER_RUN_SQL, None),
    (W.weather_monthly_summary_from_landing, W.WEATHER_MONTHLY_SUMMARY_SQL, 9),
    (W.union_locations_from_landing, W.UNION_LOCATIONS_SQL, None),
]


@pytest.mark.parametrize("query, sql, digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", scales("sf0.001", "odd"))
def test_weather_query_matches_sql(spark, scale, query, sql, digits):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale).execute(sql).fetchall(), digits)


def test_latest_run_is_the_later_complete_combined_file(spark):
    report = {r["run_stamp"]: r["complete"] for r in W.weather_run_completeness_from_landing(spark, data_dir()).collect()}
    assert report["2025-01-15_06-00-00"] and report["2024-12-02_06-00-00"]
    assert not report["2025-02-01_06-00-00"]
    assert W.latest_weather_run_from_landing(spark, data_dir()).count() == 3505


def test_no_complete_run_gives_no_rows(spark):
    rows = W.landed_weather(spark, data_dir()).where("location <> 'berlin' OR file_name NOT LIKE 'all_%'")
    partial = rows.where("NOT (file_name LIKE 'all_%' AND location = 'paris')")
    assert W.latest_weather_run(partial).count() == 0
