"""Equi-joins of a large table against a side that is usually small.

Several joins here match a large table (customers, transactions) to weather on
a calendar day.  There are only a few hundred distinct days, and a bulk update
can put a third of all rows on one day, so a shuffle join on the day would send
that third to one task.  The small side is broadcast when a cheap bounded count
proves it small; otherwise the large side is salted so that a hot key spreads
over many tasks, and the small side is replicated once per salt value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import stored

# Rows of the small side that may be broadcast.  Weather for one run is about
# 700 rows per location, so this admits thousands of locations and runs.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting early."""
    return df.limit(max_rows + 1).count() <= max_rows


def with_match(
    rows: DataFrame, column: str, keys: DataFrame, flag: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """All rows, ``flag`` true where ``column`` equals one of the ``keys`` (one column); null equals none.

    The distinct keys are written first.  Up to a bound they are broadcast and the
    rows stay where they are.  Beyond it both sides are shuffled, and as nothing
    stands between that shuffle and the join, Spark can split a frequent key.
    """
    keys = keys.toDF("_key").where("_key IS NOT NULL").distinct().withColumn(flag, F.lit(True))
    keys = stored(keys, "keys")
    if keys.count() <= max_broadcast_rows:
        keys = F.broadcast(keys)
    joined = rows.join(keys, F.col(column) == F.col("_key"), "left").drop("_key")
    return joined.withColumn(flag, F.col(flag).isNotNull())


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys`` (null keys never match).

    ``how`` is ``inner``, ``left`` (rows of ``big`` are kept), ``left_semi``
    or ``left_anti``.  The small
    side is broadcast only after its row count is checked; beyond the bound the
    join is salted on a hash of the whole big-side row, which is deterministic,
    so recomputed tasks after an executor loss give the same rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"join_small_side does not support {how} joins")
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), list(keys), how)
    salt = "_salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets).cast("long")))
    salts = F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
    salted_small = small.withColumn(salt, F.explode(salts))
    return salted_big.join(salted_small, list(keys) + [salt], how).drop(salt)
