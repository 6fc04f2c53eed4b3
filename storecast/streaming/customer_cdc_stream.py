"""Customer extracts merged into the change table as they arrive.

Each extract lands as one file of typed customer rows carrying the extract's
run clock; the stream takes one file per micro-batch, and each micro-batch is
one run of the change job at that clock.  The table's commit log records the
batch key with the merge, so a micro-batch retried after its commit is skipped:
the merge and its progress are committed together.  An extract that repeats a
key is rejected like a failed run: logged, with the table left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storecast.jobs.customer_weather_cdc import CustomerWeatherCdc

CLOCK_COLUMN = "extract_clock"
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField(CLOCK_COLUMN, T.TimestampNTZType()),
    ]
)


def merge_extract_batch(job: CustomerWeatherCdc, weather: DataFrame, batch: DataFrame, epoch_id: int) -> None:
    """Merge every extract in a micro-batch, oldest clock first, at most once each."""
    clocks = [r[0] for r in batch.select(CLOCK_COLUMN).distinct().orderBy(CLOCK_COLUMN).collect()]
    for clock in clocks:
        key = f"epoch-{epoch_id}-{clock.isoformat()}"
        if job.table.log.has_batch(key):
            continue
        rows = batch.where(F.col(CLOCK_COLUMN) == F.lit(clock).cast("timestamp_ntz")).drop(CLOCK_COLUMN)
        job.try_run(rows, weather, clock, batch_key=key)


def start_customer_cdc_stream(
    spark: SparkSession,
    extracts_dir: str,
    weather: DataFrame,
    job: CustomerWeatherCdc,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    stream = spark.readStream.schema(EXTRACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(extracts_dir)
    writer = stream.writeStream.foreachBatch(lambda b, e: merge_extract_batch(job, weather, b, e)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
