"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by side
and shards mix all sources.  Splitters from a size-weighted sample cut this
order into ranges that tasks handle independently; a range that turns out
overfull (a text with very many copies) is subdivided by document id.  Running
sums inside the ranges then place every document in its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.ranges import range_of, sampled_splitters
from storecast.session import checkpointed

RECORD_BYTES = 8  # what a document takes besides its text
ROWS_PER_RANGE = 100_000
OVERFULL = 1.5  # times the mean range


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards whose bytes differ by less than two documents.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), the text's
    ``text_crc32``, ``shard`` and ``slot``, the place in the shard, without
    gaps from 0.  A null text has no bytes; null ids and repeated rows are
    placed like others.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keys = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards, -(-rows // ROWS_PER_RANGE))
    ranged = keys.withColumn("range", range_of(F.col("key"), sampled_splitters(keys, "key", F.col("size"), total, ranges)))

    # Overfull ranges get several parts; the table of parts stays within a few rows per range.
    mean = max(1, total // ranges)
    held = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    parts = {r: -(-size // mean) for r, size in held.items() if size > OVERFULL * mean}
    part = F.lit(0)
    if parts:
        wanted = F.create_map(*[F.lit(int(x)) for item in parts.items() for x in item])
        part = F.pmod(F.xxhash64("doc_id"), F.coalesce(wanted[F.col("range")], F.lit(1))).cast("int")
    cells = ranged.withColumn("part", part)
    sizes = cells.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    before, offsets = (0, 0), []
    for r in sorted(sizes, key=lambda r: (r["range"], r["part"])):
        offsets.append((r["range"], r["part"], *before))
        before = before[0] + r["size"], before[1] + r["rows"]
    offsets = docs.sparkSession.createDataFrame(offsets, "range int, part int, bytes_before long, rows_before long")

    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = checkpointed(
        cells.join(F.broadcast(offsets), ["range", "part"]).select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(order) - 1).alias("row"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def shard_documents_from_corpus(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shards of nearly equal bytes over all documents; ``grown_shard`` is null as shards do not follow the id."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
