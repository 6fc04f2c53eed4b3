"""A table of ids as a bitmap of bounded size, to pick out rows without a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 1 << 27  # 16 MB, whatever the number of ids
MOST_BITS = 1 << 29  # 64 MB; tables for more ids than this let more and more others through
BITS_PER_ROW = 1 << 15  # of Spark's bitmap functions


class ByteTable:
    """A large array of bytes, mostly zeros, that is compressed on its way to the tasks.

    Otherwise the driver and every executor would keep all of it on disk for each step that uses it.
    """

    def __init__(self, values: np.ndarray):
        self.values = values

    def __reduce__(self) -> tuple:
        return unpacked, (pa.compress(self.values.tobytes(), codec="zstd", asbytes=True), len(self.values))


def unpacked(data: bytes, size: int) -> ByteTable:
    return ByteTable(np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8))


def bits_for(ids: int) -> int:
    """A size at which few others share a bit with one of so many ids."""
    return min(MOST_BITS, max(1 << 20, 1 << (8 * ids).bit_length()))


def bit_of(key: Column, bits: int = BITS) -> Column:
    """The bit, from 1, that stands for an id."""
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def bitmap_of(ids: DataFrame, key: str, bits: int = BITS) -> ByteTable:
    """Bytes with the bits of all ids set; tasks send bitmaps, never ids, to the driver."""
    bit = bit_of(F.col(key), bits)
    rows = ids.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = np.zeros(bits // 8, np.uint8)
    for r in rows.collect():
        start = (r["row"] - 1) * BITS_PER_ROW // 8
        out[start : start + BITS_PER_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return ByteTable(out)


def marked(bitmap: ByteTable, bits: np.ndarray) -> np.ndarray:
    """True for every id in the table, and for the few others that share a bit with one."""
    at = bits - 1
    return (bitmap.values[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def is_marked(bitmap: ByteTable, key: str) -> Column:
    """The same as a column expression."""

    @F.pandas_udf(T.BooleanType())
    def test(bits: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, bits.to_numpy()))

    return test(bit_of(F.col(key), 8 * len(bitmap.values)))
