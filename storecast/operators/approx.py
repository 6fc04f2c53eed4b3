"""Approximate distinct counts with HyperLogLog sketches.

``hll_sketch_agg`` keeps one compact binary sketch per group and merges
sketches map-side, so a store with a tenth of all rows costs one sketch per
partition rather than a shuffle of its customer ids.  The sketch size is chosen
so that the allowed error is about five standard errors (the standard error is
about ``1.04 / sqrt(2**lg_k)``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 buckets: standard error about 0.8%, against an allowed 5%.
STORE_CUSTOMERS_LG_K = 14
# 2**16 buckets: standard error about 0.4%, against an allowed 2%.
KEY_CARDINALITY_LG_K = 16


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values; 0 when there are none."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def approx_distinct_customers_per_store(transactions: DataFrame, lg_k: int = STORE_CUSTOMERS_LG_K) -> DataFrame:
    return (
        transactions.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(approx_distinct("customer_id", lg_k).alias("approx_customers"))
    )


def approx_key_cardinality(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], lg_k: int = KEY_CARDINALITY_LG_K
) -> DataFrame:
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            approx_distinct(keys[name], lg_k).alias("approx_keys"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
