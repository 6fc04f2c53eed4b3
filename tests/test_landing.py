import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storecast.plans import landing as L
from storecast.plans import views as V
from storecast.plans.customer_weather import customer_weather_city_from_landing
from storecast.sinks import files
from storecast.sinks.publish import publish
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize(
    "query, sql",
    [
        (L.column_defaults_from_landing, L.COLUMN_DEFAULTS_SQL),
        (L.parquet_per_location_sink_from_landing, L.PARQUET_PER_LOCATION_SINK_SQL),
        (L.parquet_combined_sink_from_landing, L.PARQUET_COMBINED_SINK_SQL),
        (L.csv_per_location_sink_from_landing, L.CSV_PER_LOCATION_SINK_SQL),
        (L.parquet_snapshot_sink_from_landing, L.PARQUET_SNAPSHOT_SINK_SQL),
    ],
    ids=["defaults", "per_location", "combined", "csv", "snapshot"],
)
def test_landing_matches_sql(spark, query, sql):
    assert_same_rows(query(spark, data_dir()), duck().execute(sql).fetchall())


def test_failed_write_leaves_the_old_snapshot(spark, scratch):
    path = files.write_snapshot(spark, spark.range(3), scratch + "/stage", "customers")
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        files.write_snapshot(spark, broken, scratch + "/stage", "customers")
    assert spark.read.parquet(path).count() == 3
    assert os.listdir(scratch + "/stage") == ["customers.parquet"]


def test_failed_publishing_is_undone(spark, scratch):
    for name in ("a", "b", "new_a"):
        spark.range(len(name)).write.parquet(f"{scratch}/{name}")
    moves = {f"{scratch}/new_a": f"{scratch}/a", f"{scratch}/missing": f"{scratch}/b"}
    with pytest.raises(Exception):
        publish(spark, moves, scratch + "/work")
    assert [spark.read.parquet(f"{scratch}/{name}").count() for name in ("a", "b", "new_a")] == [1, 1, 5]


def test_snapshot_written_twice_keeps_one_copy(spark, scratch):
    df = spark.read.parquet(data_dir() + "/customers.parquet")
    files.write_snapshot(spark, df, scratch, "customers")
    path = files.write_snapshot(spark, df, scratch, "customers")
    back = spark.read.parquet(path)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = files.write_snapshot(spark, spark.read.parquet(path), scratch, "customers")
    assert spark.read.parquet(again).count() == df.count()


def test_per_location_sets_read_back_exactly(spark, scratch):
    rows = L.one_run(spark, data_dir())
    run_dir = files.land_per_location(rows, scratch, L.SINK_RUN_TIME)
    back = spark.read.parquet(f"{run_dir}/file_set=berlin_weather_data_2025-03-01_06-00-00.parquet")
    want = rows.where("location = 'berlin'")
    assert back.schema == want.schema
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_round_trip_is_exact(spark, scratch):
    rows = L.one_run(spark, data_dir()).select(*L.LANDED_WEATHER_COLUMNS)
    quoted = rows.withColumn("location", F.when(F.col("location") == "paris", F.lit('par, "is"\nx ')).otherwise(F.col("location")))
    paths = files.land_csv_per_location(quoted, scratch + "/stage", L.SINK_RUN_TIME, L.LANDED_WEATHER_COLUMNS)
    assert f"{scratch}/stage/weathers_data/berlin_weather_data_2025-03-01_06-00-00.csv" in paths
    assert all(Path(p).is_file() for p in paths)
    back = spark.read.options(**files.CSV_WRITE_OPTIONS).option("multiLine", "true").schema(rows.schema).csv(paths)
    assert back.exceptAll(quoted).count() == 0 and quoted.exceptAll(back).count() == 0


def test_clustered_files_have_disjoint_ranges(spark):
    ranges = L.clustered_write_from_landing(spark, data_dir()).collect()
    total = spark.read.parquet(data_dir() + "/sale_transactions.parquet").count()
    assert sum(r["rows"] for r in ranges) == total
    spans = sorted((r["min_updated_at"], r["max_updated_at"]) for r in ranges if r["min_updated_at"] is not None)
    for (a_lo, a_hi), (b_lo, b_hi) in zip(spans, spans[1:]):
        assert a_hi <= b_lo


def test_explicit_null_times_stay_null(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "S", "n", "c", 1.005, 2.675, None, None)],
        "product_id long, sku string, product_name string, category string, price double, cost double, "
        "created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    out = L.insert_products(rows, scratch + "/p", dt.datetime(2025, 3, 1)).first()
    assert out["created_at"] is None and str(out["cost"]) == "2.68" and str(out["price"]) == "1.01"


def test_analytics_view_counts_city_rows(spark):
    got = V.analytics_view_from_landing(spark, data_dir()).first()["row_count"]
    assert got == customer_weather_city_from_landing(spark, data_dir()).count()
    assert V.analytics_view_from_landing(spark, data_dir()).first()["row_count"] == got
