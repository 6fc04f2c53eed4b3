"""Numeric coercion for typed loads.

Integer columns accept floats and numeric text and round half away from zero,
so ``'3.0'`` gives 3, ``2.5`` gives 3 and ``'-0.13'`` gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_away_to_long(c: Column, dtype: T.DataType) -> Column:
    """Round a float, decimal or integral column half away from zero to BIGINT.

    NaN, infinities and null give null.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        finite = ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18))
        return F.when(finite, F.round(d, 0).cast("long"))
    if isinstance(dtype, T.DecimalType):
        return F.round(c, 0).cast("long")
    if isinstance(dtype, T.StringType):
        return text_to_long(c)
    raise TypeError(f"cannot coerce {dtype.simpleString()} to an integer")


def text_to_long(text: Column) -> Column:
    """Numeric text to BIGINT, half away from zero; text that is not a number is null."""
    return _try_decimal(text, 0).cast("long")


def _try_decimal(text: Column, scale: int) -> Column:
    return text.try_cast(T.DecimalType(38, scale))


def text_to_long_strict(text: Column, what: str) -> Column:
    """Like :func:`text_to_long`, but text that is not a number fails the query."""
    value = text_to_long(text)
    bad = text.isNotNull() & (F.trim(text) != "") & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{what}: not a number: "), text))).otherwise(value)


def text_to_decimal(text: Column, scale: int) -> Column:
    """Numeric text to DECIMAL(38, scale), rounding half away from zero."""
    return _try_decimal(text, scale)


def double_to_money(c: Column) -> Column:
    """A double as DECIMAL(38,2) from its shortest decimal text, half away from zero."""
    return c.cast("string").cast(T.DecimalType(38, 2))
