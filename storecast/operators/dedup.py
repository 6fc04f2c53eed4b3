"""Latest row per key.

Rows with a null key are dropped; among the rest the row with the latest
ordering column wins (nulls last), and remaining ties go to the row smallest by
the other columns in column order (nulls last), so the result is deterministic.
The ``row_number() == 1`` filter lets Spark insert a partial window group limit
before the shuffle, which cuts a hot key down to one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.session import stored


def latest_first(df: DataFrame, key: str, latest: str, tie_columns: list[str] | None = None) -> list[Column]:
    """Sort order that puts the row to keep first."""
    ties = tie_columns if tie_columns is not None else [c for c in df.columns if c not in (key, latest)]
    return [F.col(latest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]


def with_superseded(df: DataFrame, key: str, latest: str, flag: str, spread: str) -> DataFrame:
    """All rows, ``flag`` true for every row but the one per key that :func:`latest_per_key` keeps.

    Of several copies of that row one is kept.  Rows are first ranked within each
    value of ``spread``, a column of few values that has nothing to do with the
    others, so that a very frequent key is ranked by many tasks.
    """
    order = latest_first(df.drop(spread), key, latest)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(key, spread).orderBy(*order)))
    ranked = stored(ranked, "ranked")
    first = ranked.where("_rank = 1")
    first = first.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return first.unionByName(ranked.where("_rank > 1")).withColumn(flag, F.col("_rank") > 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str, latest: str, tie_columns: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*latest_first(df, key, latest, tie_columns))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_report(df: DataFrame, key: str) -> DataFrame:
    """Counts of dropped null-key rows and superseded rows of a dedup."""
    k = F.col(key)
    return df.agg(
        F.count("*").alias("input_rows"),
        F.count_if(k.isNull()).alias("null_key_rows"),
        (F.count("*") - F.count_if(k.isNull()) - F.count_distinct(k)).alias("superseded_rows"),
        F.count_distinct(k).alias("kept_rows"),
    )
