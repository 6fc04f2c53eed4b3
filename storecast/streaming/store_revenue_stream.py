"""Daily transactions and revenue per store, kept current from a row stream.

Transaction rows may arrive in any order and weeks late; a later version of a
transaction replaces the earlier one.  Each micro-batch is compared with the
current rows of the transactions recorded so far (same rule as the batch dedup:
latest ``updated_at``, then smallest by the remaining columns).  What changes is
recorded first: new current rows, and the ones that they replace.  Then these
changes are added to and taken off the per-store daily table.  Both steps are
committed under the batch's key, so a retried micro-batch goes on where it
stopped.  Revenue deltas are exact decimals, so retractions cancel without drift.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storecast.operators.dedup import latest_first
from storecast.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from storecast.sinks.versioned import CommitLog, VersionedTable

TX_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
TIE_COLUMNS = [f.name for f in TX_SCHEMA.fields if f.name not in ("transaction_id", "updated_at")]
REVENUE_TYPE = T.DecimalType(38, 12)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("d_transactions", T.LongType()),
        T.StructField("d_revenue", REVENUE_TYPE),
        T.StructField("d_terms", T.LongType()),
    ]
)
# Transaction rows that became current (1) or were replaced (-1).
CHANGE_SCHEMA = T.StructType([*TX_SCHEMA.fields, T.StructField("sign", T.IntegerType())])
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue_exact", REVENUE_TYPE),
        T.StructField("revenue_terms", T.LongType()),
    ]
)


def _zero(dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.DoubleType)):
        return 0
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.min
    return ""


def rank_key(row: dict) -> tuple:
    """The winning-row rule for single rows: latest update first, then smallest, nulls last."""
    updated = row["updated_at"]
    key = [updated is None, -(updated - dt.datetime(1970, 1, 1)).total_seconds() if updated else 0.0]
    for f in TX_SCHEMA.fields:
        if f.name in TIE_COLUMNS:
            v = row[f.name]
            key.append((v is None, v if v is not None else _zero(f.dataType)))
    return tuple(key)


def winner_changes(arrived: DataFrame, recorded: DataFrame) -> DataFrame:
    """Changes of the current row per transaction (null ids are ignored).

    ``recorded`` holds every row that has been current before; the first of them
    in the rule's order is the one that still is.
    """
    arrived = arrived.where(F.col("transaction_id").isNotNull())
    ids = arrived.select("transaction_id").distinct()
    if fits_broadcast(ids, DEFAULT_BROADCAST_ROWS):
        recorded = recorded.join(F.broadcast(ids), "transaction_id", "left_semi")
    rows = arrived.withColumn("_old", F.lit(0)).unionByName(recorded.withColumn("_old", F.lit(1)))
    order = [*latest_first(rows, "transaction_id", "updated_at", TIE_COLUMNS), F.col("_old").desc()]
    best_first = Window.partitionBy("transaction_id").orderBy(*order)
    to_here = best_first.rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.withColumn("_rank", F.row_number().over(best_first)).withColumn("_olds", F.sum("_old").over(to_here))
    added = (F.col("_rank") == 1) & (F.col("_old") == 0)
    replaced = (F.col("_rank") > 1) & (F.col("_old") == 1) & (F.col("_olds") == 1)
    return ranked.withColumn("sign", F.when(added, 1).when(replaced, -1)).where("sign IS NOT NULL").select(*CHANGE_SCHEMA.names)


def record_changes(daily: VersionedTable, batch: DataFrame, batch_key: str) -> DataFrame:
    """Write the changes that a micro-batch makes, once per batch key; returns them."""
    spark, root = daily.spark, f"{daily.root}/winners"
    log = CommitLog(spark, root)
    paths = {r["batch_key"]: r["path"] for r in log.entries().select("batch_key", "path").collect()}
    if batch_key not in paths:
        recorded = spark.createDataFrame([], CHANGE_SCHEMA)
        if paths:
            recorded = spark.read.schema(CHANGE_SCHEMA).parquet(*paths.values()).where("sign = 1")
        path = f"{root}/changes/{uuid.uuid4().hex}"
        winner_changes(batch, recorded.drop("sign")).write.parquet(path)
        log.append(len(paths) + 1, path, batch_key, None)
        paths[batch_key] = path
    return spark.read.schema(CHANGE_SCHEMA).parquet(paths[batch_key])


def change_deltas(changes: DataFrame) -> DataFrame:
    """What each change adds to its store and day; rows without a store count nowhere."""
    price, sign = F.nanvl("unit_price", F.lit(None).cast("double")), F.col("sign")
    term = (F.col("quantity") * price).cast(REVENUE_TYPE)
    return changes.where(F.col("store_id").isNotNull()).select(
        "store_id",
        F.to_date("created_at").alias("day"),
        sign.cast("long").alias("d_transactions"),
        F.when(term.isNull(), 0).when(sign > 0, term).otherwise(-term).cast(REVENUE_TYPE).alias("d_revenue"),
        F.when(term.isNull(), 0).otherwise(sign).cast("long").alias("d_terms"),
    )


def fold_deltas(daily: VersionedTable, deltas: DataFrame, batch_key: str) -> None:
    """Add one micro-batch of deltas to the daily table, once per batch key."""
    if daily.log.has_batch(batch_key):
        return
    agg = deltas.groupBy("store_id", "day").agg(
        F.sum("d_transactions").alias("d_transactions"),
        F.sum("d_revenue").cast(REVENUE_TYPE).alias("d_revenue"),
        F.sum("d_terms").alias("d_terms"),
    )
    old = daily.read().alias("o")
    new = agg.alias("n")
    cond = (F.col("o.store_id") == F.col("n.store_id")) & F.col("o.day").eqNullSafe(F.col("n.day"))
    j = old.join(new, cond, "full_outer")
    merged = j.select(
        F.coalesce("o.store_id", "n.store_id").alias("store_id"),
        F.when(F.col("o.store_id").isNotNull(), F.col("o.day")).otherwise(F.col("n.day")).alias("day"),
        (F.coalesce("o.transactions", F.lit(0)) + F.coalesce("n.d_transactions", F.lit(0))).alias("transactions"),
        (F.coalesce("o.revenue_exact", F.lit(0)) + F.coalesce("n.d_revenue", F.lit(0))).cast(REVENUE_TYPE).alias(
            "revenue_exact"
        ),
        (F.coalesce("o.revenue_terms", F.lit(0)) + F.coalesce("n.d_terms", F.lit(0))).alias("revenue_terms"),
    ).where(F.col("transactions") > 0)
    daily.commit(merged, batch_key=batch_key)


def add_transactions(daily: VersionedTable, batch: DataFrame, batch_key: str) -> None:
    """Bring the daily table up to date with a micro-batch of transaction rows, once per batch key."""
    if not daily.log.has_batch(batch_key):
        fold_deltas(daily, change_deltas(record_changes(daily, batch, batch_key)), batch_key)


def daily_revenue(daily: VersionedTable) -> DataFrame:
    """``store_id, day, transactions, revenue`` of the daily table."""
    return daily.read().select(
        "store_id", "day", "transactions",
        F.when(F.col("revenue_terms") > 0, F.col("revenue_exact").cast("double")).alias("revenue"),
    )


def start_store_revenue_stream(
    spark: SparkSession,
    transactions_dir: str,
    daily: VersionedTable,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    stream = spark.readStream.schema(TX_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(transactions_dir)
    writer = stream.writeStream.foreachBatch(
        lambda batch, epoch: add_transactions(daily, batch, f"{checkpoint}-epoch-{epoch}")
    ).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, DAILY_SCHEMA)
