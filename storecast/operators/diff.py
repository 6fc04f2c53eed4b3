"""Differences between two keyed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change`` for keys added, removed or changed (null equals null)."""
    compare = [c for c in old.columns if c != key]
    o = old.select(F.col(key), F.lit(True).alias("_old"), *[F.col(c).alias(f"o_{c}") for c in compare])
    n = new.select(F.col(key), F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in compare])
    j = o.join(n, key, "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())
