"""Weather ingest: fetch what is missing, flatten every response, land one run.

Stored responses are kept in an append-only store, so a request that has been
answered is never sent again.  Open requests are sent in waves, and each wave's
answers are committed to the store before the next one starts.  A request that
stays without an answer fails the run after the last wave; all answers received
stay stored, so the next run sends only the open requests.  Otherwise the daily
rows of all stored responses are landed as one combined file named by the run
clock; a response whose arrays do not match its day spine fails the run before
anything is landed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans.series import series_to_rows
from storecast.session import new_run_dir
from storecast.sinks.files import land_combined
from storecast.sinks.versioned import CommitLog
from storecast.sources.landed import read_landed
from storecast.sources.weather_api import (
    DEFAULT_BACKOFF,
    OUTCOME_SCHEMA,
    REQUEST_COLUMNS,
    SERIES_SCHEMA,
    Transport,
    fetch_missing_only,
    weather_api_outcomes,
)

# Concurrent fetch tasks (and HTTP sessions) of one ingest run.
DEFAULT_FETCH_TASKS = 8
# Requests whose answers are committed together; a run that is killed loses the answers of one wave at most.
WAVE_REQUESTS = 1000


class UnansweredRequestError(RuntimeError):
    """Raised when requests have no answer after all retries."""


class ResponseStore:
    """Stored weather responses: an initial table plus committed batches."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.log = CommitLog(spark, root)

    def read(self) -> DataFrame:
        base = self.spark.createDataFrame([], SERIES_SCHEMA) if self.initial is None else self.initial
        base = base.select(*SERIES_SCHEMA.names)
        paths = [r["path"] for r in self.log.entries().select("path").collect()]
        if not paths:
            return base
        stored = self.spark.read.schema(OUTCOME_SCHEMA).parquet(*paths).where("error IS NULL")
        return base.unionByName(stored.drop("error"))

    def append(self, outcomes: DataFrame) -> DataFrame:
        """Commit the answers among a wave's outcomes; returns the requests without one."""
        path = f"{self.root}/batches/b-{uuid.uuid4().hex}"
        outcomes.write.parquet(path)
        self.log.append(0, path, None, None)
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(path).where("error IS NOT NULL")


def fetch_open_requests(
    requests: DataFrame,
    store: ResponseStore,
    transport_factory: Callable[[], Transport],
    run_time: dt.datetime,
    fetch_tasks: int = DEFAULT_FETCH_TASKS,
    wave_requests: int = WAVE_REQUESTS,
    backoff: float = DEFAULT_BACKOFF,
) -> None:
    """Store an answer to every request that has none; fail if one stays open."""
    missing = fetch_missing_only(requests, store.read())
    waves = -(-missing.count() // wave_requests)
    wave_of = F.pmod(F.xxhash64(*REQUEST_COLUMNS), F.lit(waves))
    unanswered, example = 0, None
    for wave in range(waves):
        sent = missing.where(wave_of == wave).repartition(fetch_tasks)
        failed = store.append(weather_api_outcomes(sent, transport_factory, run_time, backoff=backoff))
        unanswered, example = unanswered + failed.count(), example or failed.select("name", "error").first()
    if unanswered:
        raise UnansweredRequestError(f"{unanswered} weather requests without an answer, {example[0]}: {example[1]}")


def ingest_weather(
    spark: SparkSession,
    requests: DataFrame,
    store: ResponseStore,
    transport_factory: Callable[[], Transport],
    run_time: dt.datetime,
    stage_root: str,
    **fetching,
) -> str:
    """Run one ingest; returns the landed file's path.

    Further arguments are those of :func:`fetch_open_requests`.
    """
    fetch_open_requests(requests, store, transport_factory, run_time, **fetching)
    return land_combined(series_to_rows(store.read()), stage_root, run_time)


# Clock of the registered ingest run.
INGEST_RUN_TIME = dt.datetime(2025, 3, 1, 6, 0, 0)


def weather_ingest_from_landing(
    spark: SparkSession, landing: str, transport_factory: Callable[[], Transport]
) -> DataFrame:
    """Ingest against the landed requests and responses; returns the landed rows."""
    store = ResponseStore(spark, new_run_dir(spark, "weather_responses"), read_landed(spark, landing, "weather_series"))
    path = ingest_weather(
        spark,
        read_landed(spark, landing, "weather_requests"),
        store,
        transport_factory,
        INGEST_RUN_TIME,
        new_run_dir(spark, "weather_stage"),
    )
    return spark.read.parquet(path)


def fetch_missing_only_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    return fetch_missing_only(read_landed(spark, landing, "weather_requests"), read_landed(spark, landing, "weather_series"))


FETCH_MISSING_ONLY_SQL = """
SELECT DISTINCT name, latitude, longitude, start_date, end_date, daily, timezone FROM weather_requests r
WHERE NOT EXISTS (
  SELECT 1 FROM weather_series s
  WHERE s.name = r.name AND s.latitude = r.latitude AND s.longitude = r.longitude AND s.start_date = r.start_date
    AND s.end_date = r.end_date AND s.daily = r.daily AND s.timezone = r.timezone)"""
