"""Key ranges of about equal weight, from a bounded weighted sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Expected number of sampled keys per range; more make the ranges more even.
SAMPLES_PER_RANGE = 64


def sampled_splitters(rows: DataFrame, key: str, weight: Column, total: int, ranges: int) -> list[int]:
    """Boundaries that cut a long key into ranges of about equal total weight.

    A row is drawn with a probability in proportion to its weight, decided by a
    hash, so that a repeated run draws the same rows.  About
    ``ranges * SAMPLES_PER_RANGE`` keys reach the driver, whatever the input.
    """
    if ranges < 2 or not total:
        return []
    drawn = F.pmod(F.xxhash64(F.lit("sample"), *rows.columns), F.lit(1 << 40)) * F.lit(float(total)) < (
        weight * F.lit(float(ranges * SAMPLES_PER_RANGE * (1 << 40)))
    )
    keys = np.sort([r[0] for r in rows.where(drawn).select(key).collect()])
    if not len(keys):
        return []
    at = np.arange(1, ranges) * len(keys) // ranges
    return sorted({int(k) for k in keys[at]})


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of the range that holds a key, from 0; each splitter starts a range."""
    edges = np.array(splitters, np.int64)

    @F.pandas_udf(T.IntegerType())
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)
