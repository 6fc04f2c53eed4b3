"""Foreign-key orphan counts.

Each child table is first reduced to one row per foreign-key value with its row
count (map-side partial aggregation absorbs hot keys such as the online store),
and only those distinct values are anti-joined against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """One row: ``constraint_name, orphan_rows, orphan_keys``.  Null keys never count."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count("*").alias("_n"))
    parent_keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_k")).distinct()
    orphans = per_value.join(parent_keys, "_k", "left_anti")
    return orphans.agg(
        F.lit(name).alias("constraint_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count("*").alias("orphan_keys"),
    )


def foreign_key_orphans(tables: Mapping[str, DataFrame], constraints: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Orphan counts for each ``(child, column, parent, column)`` constraint."""
    parts = [
        orphan_counts(tables[child], fk, tables[parent], pk, f"{child}.{fk}>{parent}.{pk}")
        for child, fk, parent, pk in constraints
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
