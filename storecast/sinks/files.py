"""File sinks: fixed-name snapshots, weather run landings and clustered tables.

Everything is written to a work folder beside the stage first and moved into
place when it is complete (see :mod:`storecast.sinks.publish`), so a failed write
leaves the stage as it was, and a frame may read the snapshot that it replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.sinks.publish import publish, work_folder

WEATHER_FOLDER = "weathers_data"
FILE_SET_COLUMN = "file_set"

# Options that make written CSV read back exactly: quotes doubled, nothing trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def stamp_of(run_time: dt.datetime) -> str:
    """File-name stamp of a run time, ``yyyy-MM-dd_HH-mm-ss``."""
    return run_time.strftime("%Y-%m-%d_%H-%M-%S")


def write_snapshot(spark: SparkSession, df: DataFrame, stage_root: str, table: str) -> str:
    """Replace ``<stage_root>/<table>.parquet`` with ``df``; returns the path."""
    target, work = f"{stage_root.rstrip('/')}/{table}.parquet", work_folder(stage_root)
    df.write.parquet(f"{work}/{table}.parquet")
    publish(spark, {f"{work}/{table}.parquet": target}, work)
    return target


def land_per_location(rows: DataFrame, stage_root: str, run_time: dt.datetime) -> str:
    """Write one file set per location, named ``<location>_weather_data_<stamp>.parquet``.

    One job writes every location under the shared run folder; the file set
    name is the partition value, and ``location`` stays a data column.
    Returns the run folder.
    """
    run_dir = f"{stage_root.rstrip('/')}/{WEATHER_FOLDER}/run_{stamp_of(run_time)}"
    named = rows.withColumn(
        FILE_SET_COLUMN, F.concat(F.col("location"), F.lit(f"_weather_data_{stamp_of(run_time)}.parquet"))
    )
    named.repartition(FILE_SET_COLUMN).write.partitionBy(FILE_SET_COLUMN).parquet(run_dir)
    return run_dir


def landed_location_sets(spark: SparkSession, run_dir: str) -> DataFrame:
    """``location, file_name, rows`` of a per-location landing, read back."""
    back = spark.read.parquet(run_dir)
    return back.groupBy("location", F.col(FILE_SET_COLUMN).alias("file_name")).agg(F.count("*").alias("rows"))


def combined_name(run_time: dt.datetime) -> str:
    """Stage-relative path of a combined weather run."""
    return f"{WEATHER_FOLDER}/all_weather_data_{stamp_of(run_time)}.parquet"


def land_combined(rows: DataFrame, stage_root: str, run_time: dt.datetime, single_file: bool = False) -> str:
    """Write all locations of a run as ``all_weather_data_<stamp>.parquet``; returns its path."""
    name, work = combined_name(run_time), work_folder(stage_root)
    (rows.repartition(1) if single_file else rows).write.parquet(f"{work}/{name}")
    path = f"{stage_root.rstrip('/')}/{name}"
    publish(rows.sparkSession, {f"{work}/{name}": path}, work)
    return path


def land_csv_per_location(rows: DataFrame, stage_root: str, run_time: dt.datetime, columns: list[str]) -> list[str]:
    """One CSV file with a header per location, ``location`` kept in the file; returns the paths.

    A location is one file by contract, so one task writes it.  Files get their
    names, ``<location>_weather_data_<stamp>.csv``, when they are published.
    """
    spark, work = rows.sparkSession, work_folder(stage_root)
    file_set = F.regexp_replace("location", "/", "_").alias(FILE_SET_COLUMN)
    named = rows.select(*columns, file_set).repartition(FILE_SET_COLUMN)
    named.write.partitionBy(FILE_SET_COLUMN).options(**CSV_WRITE_OPTIONS).csv(f"{work}/csv")
    written = spark.read.text(f"{work}/csv").select(FILE_SET_COLUMN, "_metadata.file_path").distinct().collect()
    folder = f"{stage_root.rstrip('/')}/{WEATHER_FOLDER}"
    moves = {
        f"{work}/csv/" + unquote(r["file_path"].rsplit("/csv/", 1)[-1]): f"{folder}/{r[FILE_SET_COLUMN]}_weather_data_{stamp_of(run_time)}.csv"
        for r in written
    }
    publish(spark, moves, work)
    return sorted(moves.values())


def landed_csv_sets(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """``location, file_name, rows`` of per-location CSV files, read back."""
    back = spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", "true").schema(schema).csv(paths)
    return back.groupBy("location", F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))


def clustered(df: DataFrame, cluster_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``cluster_by``, ready to be written.

    Range partitioning keeps key ranges of files apart: two files touch at
    most at a shared endpoint value, and nulls sort first.  A row-hash
    tiebreaker lets one very frequent key value (or the null group) spread
    over adjacent files instead of one task.  Readers filtering on the keys
    then skip files by their statistics.
    """
    cols = [F.col(c).asc_nulls_first() for c in cluster_by]
    tiebreak = F.xxhash64(*df.columns)
    ranged = (
        df.repartitionByRange(partitions, *cols, tiebreak) if partitions else df.repartitionByRange(*cols, tiebreak)
    )
    return ranged.sortWithinPartitions(*cols)


def clustered_write(df: DataFrame, path: str, cluster_by: list[str], partitions: int | None = None) -> str:
    """Write ``df`` :func:`clustered`."""
    clustered(df, cluster_by, partitions).write.parquet(path)
    return path


def file_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """``file_name, rows, min_<column>, max_<column>`` for each written data file."""
    back = spark.read.parquet(path)
    return back.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("rows"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    )


def append_with_defaults(
    df: DataFrame, path: str, schema: T.StructType, defaults: dict[str, F.Column]
) -> DataFrame:
    """Append rows to a typed table, filling omitted columns from ``defaults``.

    Columns the rows supply keep their values, explicit nulls included; an
    omitted column takes its default, or null when it has none.  Returns the
    rows as written.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    out.write.mode("append").parquet(path)
    return out
