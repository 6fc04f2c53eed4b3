import datetime as dt
import uuid
from collections import Counter
from pathlib import Path

import pytest

from storecast.jobs.customer_weather_cdc import latest_combined_run
from storecast.jobs.weather_ingest import (
    FETCH_MISSING_ONLY_SQL,
    ResponseStore,
    UnansweredRequestError,
    fetch_missing_only_from_landing,
    ingest_weather,
)
from storecast.sources.landed import read_landed
from storecast.sources.weather_api import (
    DAILY_VARIABLES,
    fetch_with_retries,
    parse_archive_response,
    request_table,
    weather_api_scan,
)
from tests.conftest import assert_same_rows, data_dir, duck


class Flaky:
    def __init__(self, failures):
        self.failures = failures
        self.calls = 0

    def fetch(self, request):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("connection reset")
        return {"ok": True}


def test_retries_then_succeeds_or_raises():
    t = Flaky(2)
    assert fetch_with_retries(t, {}, sleep=lambda s: None) == {"ok": True} and t.calls == 3
    always = Flaky(100)
    with pytest.raises(OSError):
        fetch_with_retries(always, {}, sleep=lambda s: None)
    assert always.calls == 6


def test_fetch_missing_only_matches_sql(spark):
    assert_same_rows(fetch_missing_only_from_landing(spark, data_dir()), duck().execute(FETCH_MISSING_ONLY_SQL).fetchall())


class FakeArchive:
    """Made-up archive answers: two days of values for any request."""

    def fetch(self, request):
        body = {
            "latitude": request["latitude"] + 0.01,
            "longitude": request["longitude"] - 0.01,
            "daily": {"time": [1704067200, 1704153600], **{v: [1.5, None] for v in DAILY_VARIABLES}},
        }
        body["daily"]["sunrise"] = [1704090000, 1704176400]
        body["daily"]["sunset"] = [1704120000, 1704206400]
        return parse_archive_response(body)


class Choosy(FakeArchive):
    """Fails for one made-up place as long as a file exists, and notes every request."""

    def __init__(self, folder):
        self.folder = folder

    def fetch(self, request):
        (self.folder / f"asked-{uuid.uuid4().hex}").write_text(request["name"])
        if request["name"] == "p3" and (self.folder / "down").exists():
            raise OSError("connection reset")
        return super().fetch(request)


def test_answers_outlive_a_failed_run(spark, tmp_path):
    places = [(f"p{i}", float(i), 0.0) for i in range(6)]
    requests = request_table(spark, places, dt.date(2024, 1, 1), dt.date(2024, 1, 2), "UTC")
    store, stage = ResponseStore(spark, f"{tmp_path}/store"), f"{tmp_path}/stage"

    def ingest(day):
        run = dict(run_time=dt.datetime(2025, 3, day), stage_root=stage, wave_requests=2, backoff=0.0)
        return ingest_weather(spark, requests, store, lambda: Choosy(tmp_path), **run)

    def asked():
        return Counter(p.read_text() for p in tmp_path.glob("asked-*"))

    (tmp_path / "down").touch()
    with pytest.raises(UnansweredRequestError, match="1 weather requests without an answer, p3: OSError"):
        ingest(1)
    assert store.read().count() == 5 and not Path(stage).exists() and asked()["p3"] == 6
    (tmp_path / "down").rename(tmp_path / "up")
    assert spark.read.parquet(ingest(2)).count() == 12
    assert asked() == {"p3": 7} | {f"p{i}": 1 for i in (0, 1, 2, 4, 5)}


def test_scan_builds_series_rows(spark):
    requests = read_landed(spark, data_dir(), "weather_requests").limit(3)
    rows = weather_api_scan(requests, FakeArchive, dt.datetime(2025, 3, 1)).collect()
    assert len(rows) == 3 and rows[0]["time_end"] - rows[0]["time"] == 2 * 86400
    assert rows[0]["weather_code"] == "[1.5, null]"


def test_request_table_asks_for_every_variable(spark):
    from storecast.sources.weather_api import REQUEST_COLUMNS

    df = request_table(spark, [("berlin", 52.52, 13.41), ("paris", 48.85, 2.35)], dt.date(2023, 1, 1), dt.date(2024, 12, 1), "Europe/London")
    rows = df.orderBy("name").collect()
    assert [r["name"] for r in rows] == ["berlin", "paris"]
    assert rows[0]["daily"].split(",") == DAILY_VARIABLES
    assert set(REQUEST_COLUMNS) <= set(df.columns) and "requested_at" in df.columns
