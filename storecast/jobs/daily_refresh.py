"""The daily refresh: land sales and weather in one stage, and bring view and change table up to date.

A run first prepares everything in a work folder laid out like the stage: checked
snapshots of the sales tables and one combined weather file of all stored
responses.  The change table's next version is merged from these files.  Only when
it is written do the files move into the stage, and only then is the version
committed.  So a run that fails leaves the stage, the view and the change table of
the run before it; what has moved is moved back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.jobs.customer_weather_cdc import CustomerWeatherCdc
from storecast.jobs.sales_extract import EXTRACT_TABLES, prepare_snapshot
from storecast.jobs.weather_ingest import ResponseStore, fetch_open_requests
from storecast.operators.dedup import latest_per_key
from storecast.plans.series import series_to_rows
from storecast.plans.views import define_city_view, stage_city_view_sql
from storecast.sinks.files import combined_name
from storecast.sinks.publish import publish, work_folder
from storecast.sources.external import external_table
from storecast.sources.stage import PinnedParquetTable
from storecast.sources.weather_api import Transport
from storecast.tables import CUSTOMERS, RAW_SPECS, WEATHER, TableSpec

REPORT = "object string, rows bigint, freshest timestamp_ntz"


def staged_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The typed raw table over the files of a stage that the table's pattern matches."""
    table = PinnedParquetTable(spark, root, spec.pattern)
    table.define()
    return external_table(table.read(), spec)


class DailyRefresh:
    """One stage, the stored weather responses and the change table that belong together."""

    def __init__(self, spark: SparkSession, stage_root: str, responses: ResponseStore, changes: CustomerWeatherCdc):
        self.spark = spark
        self.stage = stage_root.rstrip("/")
        self.responses = responses
        self.changes = changes

    def run(
        self,
        read_source: Callable[[str], DataFrame],
        requests: DataFrame,
        transport_factory: Callable[[], Transport],
        clock: dt.datetime,
    ) -> DataFrame:
        """Refresh everything at ``clock``; returns :meth:`report`."""
        work, weather_file = work_folder(self.stage), combined_name(clock)
        for table in EXTRACT_TABLES:
            prepare_snapshot(read_source(table), table, work)
        fetch_open_requests(requests, self.responses, transport_factory, clock)
        series_to_rows(self.responses.read()).write.parquet(f"{work}/{weather_file}")

        landed = [*(f"{table}.parquet" for table in EXTRACT_TABLES), weather_file]
        moves = {f"{work}/{name}": f"{self.stage}/{name}" for name in landed}
        customers = latest_per_key(staged_table(self.spark, work, CUSTOMERS), "customer_id", "updated_at")
        weather = staged_table(self.spark, work, WEATHER)
        self.changes.run(customers, weather, clock, before_commit=lambda _: publish(self.spark, moves, work))
        self.view = define_city_view(self.spark, stage_city_view_sql(self.spark, self.stage))
        return self.report()

    def report(self) -> DataFrame:
        """Rows and freshest time of every object as readers find it now."""
        tables = {table: (staged_table(self.spark, self.stage, RAW_SPECS[table]), "updated_at") for table in EXTRACT_TABLES}
        tables["weather"] = staged_table(self.spark, self.stage, WEATHER), "date_col"
        tables["customer_weather_city"] = self.spark.table(self.view), "weather_date"
        tables["customer_weather_cdc"] = self.changes.read(), "cdc_update_timestamp"
        counts = [df.agg(F.lit(name), F.count("*"), F.max(time)) for name, (df, time) in tables.items()]
        # Collected at once, as the next run replaces the files; one job counts all objects side by side.
        return self.spark.createDataFrame(reduce(DataFrame.union, counts).collect(), REPORT)
