import pytest
from pyspark.errors import AnalysisException

from storecast.plans import source as P
from storecast.sources.jdbc import TableSource, key_ranges, scan_table
from storecast.sources.landed import read_landed
from tests.conftest import assert_same_rows, data_dir, duck, scales


@pytest.mark.parametrize("scale", scales("sf0.001", "odd"))
@pytest.mark.parametrize("ranges", [1, 8, 50])
def test_ranges_deliver_every_row_once(spark, ranges, scale):
    got = P.transactions_in_ranges_from_landing(spark, data_dir(scale), ranges)
    source = read_landed(spark, data_dir(scale), "sale_transactions")
    assert got.drop("range_no").exceptAll(source).isEmpty() and source.exceptAll(got.drop("range_no")).isEmpty()
    spans = got.groupBy("range_no").agg({"transaction_id": "min"}).join(
        got.groupBy("range_no").agg({"transaction_id": "max"}), "range_no"
    )
    spans = sorted(tuple(r) for r in spans.where("`min(transaction_id)` IS NOT NULL").collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:])) and len(spans) <= ranges
    assert got.where("transaction_id IS NULL").select("range_no").distinct().count() <= 1


def test_bounds_only_split(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -5, 0, 3, 3, 9, 10**12]], "id long")
    source = TableSource(spark, {"t": rows})
    for bounds in ((0, 3), (None, None), (-5, 10**12), (3, 3)):
        assert sorted(source.read("t", key_ranges("id", *bounds, 4)).collect(), key=str) == sorted(rows.collect(), key=str)
    assert scan_table(TableSource(spark, {"t": rows.limit(0)}), "t", "id").count() == 0


def test_query_at_the_source(spark):
    spark.range(1).createOrReplaceTempView("stores")
    got = P.stock_by_store_from_landing(spark, data_dir())
    assert spark.table("stores").columns == ["id"] and not spark.catalog.tableExists("inventory")
    assert_same_rows(got, duck().execute(P.STOCK_BY_STORE).fetchall())
    with pytest.raises(AnalysisException):
        P.stock_by_store_from_landing(spark, data_dir(), "SELECT nothing FROM inventory")
    assert spark.table("stores").columns == ["id"]
    spark.catalog.dropTempView("stores")
