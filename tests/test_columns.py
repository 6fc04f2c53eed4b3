import pytest
from pyspark.sql import functions as F

from storecast.plans import columns as C
from tests.conftest import data_dir


def test_record_hash_equal_rows_equal_hashes(spark):
    df = C.record_hash_from_landing(spark, data_dir())
    cols = [c for c in df.columns if c != "record_hash"]
    assert df.groupBy(*cols).agg(F.count_distinct("record_hash").alias("n")).where("n > 1").count() == 0
    assert df.select("record_hash").distinct().count() == df.select(*cols).distinct().count()


def test_preview_returns_ten_input_rows(spark):
    df = C.preview_limit_from_landing(spark, data_dir())
    rows = df.collect()
    assert len(rows) == 10
    from storecast.plans.raw import raw_inventory

    assert df.exceptAll(raw_inventory(spark, data_dir())).count() == 0


def test_peek_parquet_is_one_input_row(spark):
    import json

    rows = C.stage_peek_parquet_from_landing(spark, data_dir()).collect()
    assert len(rows) == 1
    obj = json.loads(rows[0]["value"])
    inv = spark.read.parquet(data_dir() + "/inventory.parquet")
    assert set(obj) == set(inv.columns)
    cond = F.lit(True)
    for k, v in obj.items():
        cond = cond & (F.col(k).isNull() if v is None else (F.col(k) == F.lit(v)))
    assert inv.where(cond).count() >= 1
