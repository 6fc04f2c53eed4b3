"""Daily weather from an archive API, one request per location.

Requests are rows of a DataFrame; ``mapInPandas`` sends them from executors,
one transport (one HTTP session) per partition, retrying failures with
exponential backoff.  Each answer becomes one raw series row: the request,
the fetch time, the coordinates the service answered with, the regular day
spine (start, end, step in epoch seconds) and one JSON array text per daily
variable.  A transport may also report that a request has no answer yet.

:func:`weather_api_outcomes` has a row for every request, with the error where
there is no answer, so that one failure costs no other answer.
:func:`weather_api_scan` has answers only and fails on the first error.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Daily variables requested for every location, in request order.
DAILY_VARIABLES = [
    "temperature_2m_mean",
    "weather_code",
    "sunshine_duration",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "sunrise",
    "sunset",
    "rain_sum",
    "snowfall_sum",
]
# Retries after the first attempt, and the backoff factor in seconds.
DEFAULT_RETRIES = 5
DEFAULT_BACKOFF = 0.2
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"

REQUEST_COLUMNS = ["name", "latitude", "longitude", "start_date", "end_date", "daily", "timezone"]

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("daily", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("response_latitude", T.DoubleType()),
        T.StructField("response_longitude", T.DoubleType()),
        T.StructField("time", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("interval", T.LongType()),
    ]
    + [T.StructField(v, T.StringType()) for v in DAILY_VARIABLES]
)


class Transport(Protocol):
    """Answers one request: a response dict, or ``None`` when there is no answer yet.

    A response has ``latitude``, ``longitude``, ``time``, ``time_end``,
    ``interval`` and ``variables`` (name to list of values).
    """

    def fetch(self, request: dict) -> dict | None: ...


class HttpArchiveTransport:
    """The archive service over HTTPS, with day times as epoch seconds."""

    def __init__(self, url: str = ARCHIVE_URL, timeout: float = 60.0):
        self.url = url
        self.timeout = timeout

    def fetch(self, request: dict) -> dict | None:
        params = {
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "start_date": str(request["start_date"]),
            "end_date": str(request["end_date"]),
            "daily": request["daily"],
            "timezone": request["timezone"],
            "timeformat": "unixtime",
        }
        url = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                body = json.load(resp)
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            raise
        return parse_archive_response(body)


def parse_archive_response(body: dict) -> dict:
    """Turn the service's JSON (``daily.time`` in epoch seconds) into a response."""
    daily = body.get("daily") or {}
    times = daily.get("time") or []
    interval = int(times[1] - times[0]) if len(times) > 1 else 86400
    start = int(times[0]) if times else 0
    return {
        "latitude": body.get("latitude"),
        "longitude": body.get("longitude"),
        "time": start,
        "time_end": start + interval * len(times),
        "interval": interval,
        "variables": {k: v for k, v in daily.items() if k != "time"},
    }


def fetch_with_retries(
    transport: Transport, request: dict, retries: int = DEFAULT_RETRIES, backoff: float = DEFAULT_BACKOFF,
    sleep: Callable[[float], None] = time.sleep,
) -> dict | None:
    """Call the transport, retrying failures ``retries`` times with backoff."""
    for attempt in range(retries + 1):
        try:
            return transport.fetch(request)
        except Exception:
            if attempt == retries:
                raise
            sleep(backoff * (2**attempt))
    return None


def series_row(request: dict, response: dict, fetched_at: dt.datetime) -> dict:
    values = response.get("variables", {})
    row = {c: request[c] for c in REQUEST_COLUMNS}
    row.update(
        fetched_at=fetched_at,
        response_latitude=response.get("latitude"),
        response_longitude=response.get("longitude"),
        time=int(response["time"]),
        time_end=int(response["time_end"]),
        interval=int(response["interval"]),
    )
    wanted = request["daily"].split(",")
    for v in DAILY_VARIABLES:
        row[v] = json.dumps(values[v]) if v in wanted and v in values else None
    return row


OUTCOME_SCHEMA = T.StructType([*SERIES_SCHEMA.fields, T.StructField("error", T.StringType())])
NO_ANSWER = "no answer yet"


def weather_api_outcomes(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    fetched_at: dt.datetime,
    retries: int = DEFAULT_RETRIES,
    backoff: float = DEFAULT_BACKOFF,
) -> DataFrame:
    """One row per request: the raw series, or only the request and its last ``error``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                try:
                    response = fetch_with_retries(transport, request, retries, backoff)
                    row = {"error": NO_ANSWER} if response is None else series_row(request, response, fetched_at)
                except Exception as error:
                    row = {"error": f"{type(error).__name__}: {error}"}
                rows.append({c: request[c] for c in REQUEST_COLUMNS} | row)
            yield pd.DataFrame(rows, columns=OUTCOME_SCHEMA.names, dtype=object)

    return requests.mapInPandas(scan, OUTCOME_SCHEMA)


def weather_api_scan(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    fetched_at: dt.datetime,
    retries: int = DEFAULT_RETRIES,
    backoff: float = DEFAULT_BACKOFF,
    fetch_tasks: int | None = None,
) -> DataFrame:
    """One raw series row per answered request.

    ``fetch_tasks`` spreads the requests over that many tasks (and so that
    many concurrent HTTP sessions); by default the requests' own partitioning
    is kept.
    """
    names = [f.name for f in SERIES_SCHEMA.fields]
    if fetch_tasks:
        requests = requests.repartition(fetch_tasks)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                response = fetch_with_retries(transport, request, retries, backoff)
                if response is not None:
                    rows.append(series_row(request, response, fetched_at))
            yield pd.DataFrame(rows, columns=names)

    return requests.mapInPandas(scan, SERIES_SCHEMA)


def fetch_missing_only(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct requests with no stored response (all seven request columns equal)."""
    wanted = requests.select(*REQUEST_COLUMNS).distinct()
    answered = responses.select(*REQUEST_COLUMNS)
    return wanted.join(answered, REQUEST_COLUMNS, "left_anti")


def request_table(spark, locations: list[tuple[str, float, float]], start: dt.date, end: dt.date, timezone: str) -> DataFrame:
    """Requests for the daily variables of each ``(name, latitude, longitude)``."""
    rows = [(n, float(lat), float(lon), start, end, ",".join(DAILY_VARIABLES), timezone) for n, lat, lon in locations]
    schema = "name string, latitude double, longitude double, start_date date, end_date date, daily string, timezone string"
    return spark.createDataFrame(rows, schema).withColumn("requested_at", F.current_timestamp().cast("timestamp_ntz"))
