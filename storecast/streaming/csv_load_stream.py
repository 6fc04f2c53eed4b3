"""Continuous load of staged transaction CSV files.

The stage listing arrives as a stream of ``path, size_bytes, modified_at``
rows.  Each micro-batch loads the listed files that are not recorded yet, with
the same all-or-nothing rule and commit as the batch load.  Because pending
files are found by an anti-join against the recorded ones, a micro-batch that
is replayed after a restart loads nothing twice, and progress lives in the
stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storecast.jobs.csv_load import StagedCsvLoad
from storecast.sources.csv_files import FolderCsvSource

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("md5", T.StringType()),
    ]
)


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def listing_rows_stream(spark: SparkSession, listing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Listing rows arriving as Parquet files in ``listing_dir``."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(listing_dir)


def folder_listing_stream(spark: SparkSession, stage_root: str, files_per_trigger: int = 100) -> DataFrame:
    """Files arriving in a real stage folder, as ``path, size_bytes, modified_at``.

    Only the binary file source's metadata columns are selected, so file
    contents are never read here.
    """
    prefix = stage_root.rstrip("/").split("://")[-1] + "/"
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(stage_root)
    )
    return files.select(
        F.expr(f"substring(path, instr(path, '{prefix}') + {len(prefix)})").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def start_csv_load_stream(
    spark: SparkSession,
    listing: DataFrame,
    lines: DataFrame | FolderCsvSource,
    load: StagedCsvLoad,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading listed files as their listing rows arrive on ``listing``."""

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        load.load_batch(load.pending(batch), lines, batch_key=f"{checkpoint}-epoch-{epoch_id}")

    writer = listing.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
