"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one reads it, so a stopped run can go on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.jaccard_join import one_of_each_group
from storecast.llm.line_dedup import without_repeated_passages
from storecast.llm.packing import training_sequences
from storecast.llm.quality_rules import BLANKS, keep_good_documents
from storecast.llm.secret_scan import redact_documents
from storecast.session import new_run_dir


def recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the current quality policy rejects, null and empty texts among them."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of passages that repeat across documents, and documents that held nothing else.

    A null text stays null; documents without words before this stage go too.
    """
    rest = without_repeated_passages(docs)
    return recounted(rest.where(F.col("text").isNull() | (F.length(F.btrim("text", F.lit(BLANKS))) > 0)))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, with all rows that repeat it."""
    return one_of_each_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return recounted(redact_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences; every piece comes with its token ids and its place."""
    return training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
