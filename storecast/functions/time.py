"""Time conversions that never depend on the session time zone.

Landed files carry instants as epoch seconds, epoch nanoseconds or real
timestamps.  All of them are shown as UTC wall-clock ``TIMESTAMP_NTZ`` values.
Conversions use exact long arithmetic: dividing nanoseconds as doubles would
round ``.499999999`` seconds up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
NANOS_PER_SECOND = 1_000_000_000
MICROS_PER_SECOND = 1_000_000

# File-name stamp of a run, as written by the weather landing jobs.
RUN_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
# Text form of exported timestamps in CSV extracts.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds (integral) as UTC wall clock; null stays null."""
    return F.timestamp_add("SECOND", _col(seconds).cast("long"), F.expr(EPOCH_NTZ))


def div_round_half_away(value: Column, divisor: int) -> Column:
    """Long division rounding half away from zero; exact, never overflows."""
    v = value.cast("long")
    whole = F.call_function("div", v, F.lit(divisor).cast("long"))
    rest = v % F.lit(divisor).cast("long")
    half = divisor // 2
    bump = F.when(rest >= half, 1).when(rest <= -half, -1).otherwise(0)
    return whole + bump


def epoch_nanos_to_ntz(nanos: Column | str) -> Column:
    """Epoch nanoseconds to whole-second UTC wall clock, half away from zero.

    ``1704153599499999999`` gives 23:59:59 and ``1704153599500000000`` gives
    the next midnight.
    """
    return epoch_seconds_to_ntz(div_round_half_away(_col(nanos), NANOS_PER_SECOND))


def timestamp_micros(ts: Column | str, dtype: T.DataType) -> Column:
    """Microseconds since the epoch of a real timestamp, zone-independent."""
    c = _col(ts)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)
    return F.unix_micros(c)


def to_whole_second_ntz(c: Column | str, dtype: T.DataType) -> Column:
    """Whole-second UTC wall clock from whatever a landed file actually holds.

    Long columns are epoch nanoseconds; real timestamps (with or without zone)
    are rounded to whole seconds half away from zero.  Equal instants give equal
    results either way.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return epoch_nanos_to_ntz(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = timestamp_micros(c, dtype)
        return epoch_seconds_to_ntz(div_round_half_away(micros, MICROS_PER_SECOND))
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("timestamp_ntz")
    raise TypeError(f"cannot read {dtype.simpleString()} as a timestamp")


def run_stamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd_HH-mm-ss`` of a wall-clock time; fractions are dropped."""
    return F.date_format(_col(ts), RUN_STAMP_FORMAT)


def timestamp_text(ts: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text for CSV extracts."""
    return F.date_format(_col(ts), TEXT_TIMESTAMP_FORMAT)


def spine_seconds(start: Column | str, end: Column | str, step: Column | str) -> Column:
    """Epoch seconds from ``start`` up to, but excluding, ``end`` by ``step``.

    An empty range gives an empty array instead of the error ``sequence``
    raises; a non-positive step with a non-empty range fails the query.
    """
    s, e, st = _col(start).cast("long"), _col(end).cast("long"), _col(step).cast("long")
    return (
        F.when(s >= e, F.array().cast("array<bigint>"))
        .when(st <= 0, F.raise_error(F.lit("weather series step must be positive")))
        .otherwise(F.sequence(s, e - 1, st))
    )


def date_spine(start: Column | str, end: Column | str, step: Column | str) -> Column:
    """Array of UTC wall-clock steps from ``start`` up to, but excluding, ``end``."""
    return F.transform(spine_seconds(start, end, step), epoch_seconds_to_ntz)
