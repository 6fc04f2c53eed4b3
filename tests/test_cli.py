import datetime as dt

from storecast.cli import main
from tests.conftest import data_dir


def test_report_command_writes_the_report(spark, scratch):
    assert main(["report", "inventory_reorder_alerts", "--landing", data_dir(), "--out", scratch + "/alerts"], spark) == 0
    assert spark.read.parquet(scratch + "/alerts").count() > 0
