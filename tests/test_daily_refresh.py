import datetime as dt

import pytest

from storecast.cli import main
from storecast.jobs.customer_weather_cdc import CustomerWeatherCdc
from storecast.sources.weather_api import DAILY_VARIABLES, request_table


class NoDays:
    """A made-up archive whose answers hold no days."""

    def fetch(self, request):
        return {"time": 0, "time_end": 0, "interval": 86400, "variables": {}}


def rows_of(report):
    return {r["object"]: (r["rows"], r["freshest"]) for r in report.collect()}


class OneDay:
    """A made-up archive with one day of values."""

    def fetch(self, request):
        variables = {v: [1] for v in DAILY_VARIABLES}
        return {"time": 0, "time_end": 86400, "interval": 86400, "variables": variables}


def test_ingest_starts_from_the_command_line(spark, scratch, capsys):
    requests = request_table(spark, [("berlin", 52.52, 13.41)], dt.date(1970, 1, 1), dt.date(1970, 1, 1), "UTC")
    requests.write.parquet(scratch + "/requests")
    folders = ["--requests", scratch + "/requests", "--responses", scratch + "/responses", "--stage", scratch + "/stage"]
    assert main(["weather-ingest", *folders, "--clock", "2025-03-01T06:00:00"], spark, OneDay) == 0
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert path.endswith("weathers_data/all_weather_data_2025-03-01_06-00-00.parquet")
    assert spark.read.parquet(path).count() == 1
