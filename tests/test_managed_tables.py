import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storecast.jobs import managed_tables as M
from storecast.plans.weather import landed_weather, latest_combined_file
from storecast.sinks.catalog import insert_by_name, replace_table
from storecast.sinks.files import file_ranges
from storecast.sources.landed import read_landed
from tests.conftest import assert_same_rows, data_dir, duck


def test_tables_hold_all_rows(spark):
    assert_same_rows(M.managed_row_counts_from_landing(spark, data_dir()), duck().execute(M.MANAGED_ROW_COUNTS_SQL).fetchall())


def test_columns_are_as_declared(spark):
    described = M.managed_tables_load_from_landing(spark, data_dir()).orderBy("table_name", "position").collect()
    by_table = {}
    for r in described:
        by_table.setdefault(r.table_name, []).append(r)
    assert [(r.column_name, r.data_type) for r in by_table["berlin_weather"]] == [
        ("date", "TIMESTAMP_NTZ"),
        ("location_name", "STRING"),
        ("latitude", "DOUBLE"),
        ("longitude", "DOUBLE"),
        ("temperature_2m_mean", "DOUBLE"),
        ("weather_code", "BIGINT"),
        ("sunshine_duration", "DOUBLE"),
        ("temperature_2m_max", "DOUBLE"),
        ("temperature_2m_min", "DOUBLE"),
        ("sunrise", "TIMESTAMP_NTZ"),
        ("sunset", "TIMESTAMP_NTZ"),
    ]
    for table in M.TABLES:
        source = read_landed(spark, data_dir(), table.source)
        assert [r.column_name for r in by_table[table.name]] == source.columns
        counts = source.agg(*[F.count(c) for c in source.columns]).first()
        assert [r.filled for r in by_table[table.name]] == list(counts)
    prices = duck().execute("SELECT sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,2))) FROM products").fetchone()[0]
    price = next(r for r in by_table["products"] if r.column_name == "price")
    assert (price.data_type, price.total) == ("DECIMAL(38,2)", Decimal(prices))
    codes = latest_combined_file(landed_weather(spark, data_dir())).where("location = 'berlin' AND NOT isnan(weather_code)")
    assert next(r for r in by_table["berlin_weather"] if r.column_name == "weather_code").filled == codes.count()


def test_omitted_times_take_the_insert_time(spark):
    M.load_managed_tables(spark, data_dir())
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    insert_by_name(spark.createDataFrame([(-1, "S", None)], "product_id long, sku string, updated_at timestamp_ntz"), "staging.products")
    row = spark.table("staging.products").where("product_id = -1").first()
    assert before <= row.created_at <= before + dt.timedelta(minutes=5)
    assert row.updated_at is None and row.price is None


def test_tables_are_clustered_and_replaced_as_a_whole(spark):
    rows = spark.range(40_000).selectExpr("id", "hash(id) % 1000 AS code")
    name = replace_table(rows, "staging", "clustered_test", ["code"])
    folder = spark.table(name).select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).first()[0]
    spans = sorted((r.min_code, r.max_code) for r in file_ranges(spark, folder, "code").collect())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    replace_table(rows.limit(5).withColumn("more", F.lit(1)), "staging", "clustered_test")
    assert spark.table(name).columns == ["id", "code", "more"] and spark.table(name).count() == 5


def test_any_location_has_a_table_name():
    assert M.weather_table("los_angeles") == "los_angeles_weather"
    assert len({M.weather_table(x) for x in ("Paris", "paris", "par is", "pár/is")}) == 4
