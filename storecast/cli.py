"""Command line: run a report or a job against a landing folder.

    spark-submit --py-files storecast.zip -m storecast report customer_weather_city \\
        --landing s3a://lake/landing --out s3a://lake/reports/customer_weather_city

Reports are written as Parquet (or CSV) to ``--out``; jobs write under their
own table folders.  Times are UTC wall clock in ISO form.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from storecast.jobs import customer_weather_cdc, sales_extract
from storecast.jobs.csv_load import TRANSACTIONS_CSV, WEATHER_CSV, StagedCsvLoad
from storecast.jobs.daily_refresh import DailyRefresh
from storecast.jobs.weather_ingest import ResponseStore, ingest_weather
from storecast.plans import columns, customer_weather, quality, raw, sales, series, stage, views, weather
from storecast.plans.raw import raw_customers, raw_customers_next
from storecast.plans.weather import landed_weather
from storecast.session import apply_scale_settings
from storecast.sources.jdbc import JdbcSettings
from storecast.sources.weather_api import HttpArchiveTransport, Transport

# Reports by name; each reads the landed tables of a folder.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "customer_weather_city": customer_weather.customer_weather_city_from_landing,
    "customer_weather_all": customer_weather.customer_weather_all_from_landing,
    "raw_customers": raw.raw_customers,
    "raw_sales_transactions": raw.raw_sales_transactions,
    "raw_stores": raw.raw_stores,
    "raw_inventory": raw.raw_inventory,
    "raw_products": raw.raw_products,
    "raw_managers": raw.raw_managers,
    "raw_weather": weather.raw_weather_from_landing,
    "latest_weather_run": weather.latest_weather_run_from_landing,
    "weather_run_completeness": weather.weather_run_completeness_from_landing,
    "weather_monthly_summary": weather.weather_monthly_summary_from_landing,
    "weather_series_to_rows": series.weather_series_to_rows_from_landing,
    "row_count": quality.row_count_from_landing,
    "null_key_count": quality.null_key_count_from_landing,
    "duplicate_key_count": quality.duplicate_key_count_from_landing,
    "quality_report": quality.quality_report_from_landing,
    "foreign_key_orphans": quality.foreign_key_orphans_from_landing,
    "approx_key_cardinality": quality.approx_key_cardinality_from_landing,
    "approx_distinct_customers_per_store": quality.approx_distinct_customers_per_store_from_landing,
    "transactions_dedup": sales.transactions_dedup_from_landing,
    "customer_latest_state": sales.customer_latest_state_from_landing,
    "snapshot_diff": sales.snapshot_diff_from_landing,
    "daily_store_sales_weather": sales.daily_store_sales_weather_from_landing,
    "product_margin_by_category": sales.product_margin_by_category_from_landing,
    "sales_by_channel_month": sales.sales_by_channel_month_from_landing,
    "inventory_reorder_alerts": sales.inventory_reorder_alerts_from_landing,
    "late_updates_by_store": sales.late_updates_by_store_from_landing,
    "revenue_by_weather_condition": sales.revenue_by_weather_condition_from_landing,
    "stage_pattern_scan": stage.stage_pattern_scan_from_landing,
    "unclaimed_stage_files": stage.unclaimed_stage_files_from_landing,
    "record_hash": columns.record_hash_from_landing,
    "analytics_view": views.analytics_view_from_landing,
}


def _clock(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=None)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="storecast", description="Retail and weather ELT on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="write one report of a landing folder")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--landing", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    c = sub.add_parser("cdc-run", help="merge one customer extract into the change table")
    c.add_argument("--landing", required=True)
    c.add_argument("--table", required=True)
    c.add_argument("--extract", choices=["customers", "customers_next"], default="customers")
    c.add_argument("--clock", required=True, type=_clock)

    load = sub.add_parser("csv-load", help="load staged CSV files not loaded yet")
    load.add_argument("--landing", required=True, help="folder with stage_files and stage_csv_lines")
    load.add_argument("--table", required=True)
    load.add_argument("--kind", choices=["transactions", "weather"], default="transactions")
    load.add_argument("--files-per-commit", type=int, default=None)

    e = sub.add_parser("sales-extract", help="snapshot the sales tables from the source database")
    e.add_argument("--stage", required=True)
    e.add_argument("--partitions", type=int, default=8)

    for name, text in (
        ("weather-ingest", "ask the weather archive for all open requests and land one combined run"),
        ("daily-refresh", "land sales and weather, and bring view and change table up to date"),
    ):
        w = sub.add_parser(name, help=text)
        w.add_argument("--requests", required=True, help="Parquet table of weather requests")
        w.add_argument("--responses", required=True, help="folder of the stored responses")
        w.add_argument("--stage", required=True)
        w.add_argument("--clock", type=_clock, default=None, help="UTC time of the run; now if left out")
    w.add_argument("--table", required=True, help="folder of the customer-weather change table")
    w.add_argument("--partitions", type=int, default=8)
    return p


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    archive: Callable[[], Transport] = HttpArchiveTransport,
) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName(f"storecast-{args.command}").getOrCreate()
        apply_scale_settings(spark)
    if args.command == "report":
        df = REPORTS[args.name](spark, args.landing)
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    elif args.command == "cdc-run":
        job = customer_weather_cdc.CustomerWeatherCdc(spark, args.table)
        read = raw_customers if args.extract == "customers" else raw_customers_next
        weather_run = customer_weather_cdc.latest_combined_run(landed_weather(spark, args.landing))
        if job.try_run(read(spark, args.landing), weather_run, args.clock) is None:
            return 2
    elif args.command == "csv-load":
        spec = TRANSACTIONS_CSV if args.kind == "transactions" else WEATHER_CSV
        stage_name = "sales_stage" if args.kind == "transactions" else "weather_stage"
        load = StagedCsvLoad(spark, args.table, spec)
        listing = stage.stage_listing(spark, args.landing).where(f"stage = '{stage_name}'")
        load.run(listing, stage.stage_lines(spark, args.landing), files_per_commit=args.files_per_commit)
    elif args.command == "sales-extract":
        source = sales_extract.jdbc_source(spark, JdbcSettings.from_env(), args.partitions)
        sales_extract.extract_sales(spark, source, args.stage).show(truncate=False)
    elif args.command in ("weather-ingest", "daily-refresh"):
        clock = args.clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        store, requests = ResponseStore(spark, args.responses), spark.read.parquet(args.requests)
        if args.command == "weather-ingest":
            print(ingest_weather(spark, requests, store, archive, clock, args.stage))
        else:
            source = sales_extract.jdbc_source(spark, JdbcSettings.from_env(), args.partitions)
            changes = customer_weather_cdc.CustomerWeatherCdc(spark, args.table)
            DailyRefresh(spark, args.stage, store, changes).run(source, requests, archive, clock).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
