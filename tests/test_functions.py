import datetime as dt

import pytest
from pyspark.sql import functions as F

from storecast.functions.hashing import record_hash
from storecast.functions.numeric import round_half_away_to_long, text_to_long, text_to_long_strict
from storecast.functions.time import date_spine, epoch_nanos_to_ntz, epoch_seconds_to_ntz, run_stamp, timestamp_text
from pyspark.sql import types as T


def test_epoch_seconds_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704153600,), (None,)], "s bigint")
        got = [r[0] for r in df.select(epoch_seconds_to_ntz("s")).collect()]
        assert got == [dt.datetime(2024, 1, 2), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "nanos, expected",
    [
        (1704153599499999999, dt.datetime(2024, 1, 1, 23, 59, 59)),
        (1704153599500000000, dt.datetime(2024, 1, 2, 0, 0, 0)),
        (-1500000000, dt.datetime(1969, 12, 31, 23, 59, 58)),
        (-1499999999, dt.datetime(1969, 12, 31, 23, 59, 59)),
        (9223372036854775807, dt.datetime(2262, 4, 11, 23, 47, 17)),
        (None, None),
    ],
)
def test_epoch_nanos_rounds_half_away_from_zero(spark, nanos, expected):
    df = spark.createDataFrame([(nanos,)], "n bigint")
    assert df.select(epoch_nanos_to_ntz("n")).first()[0] == expected


def test_integer_coercion_from_text_and_float(spark):
    df = spark.createDataFrame([("3.0", 2.5), ("-0.13", -2.5), (None, float("nan"))], "t string, f double")
    rows = df.select(
        text_to_long(F.col("t")), round_half_away_to_long(F.col("f"), T.DoubleType())
    ).collect()
    assert [tuple(r) for r in rows] == [(3, 3), (0, -3), (None, None)]


def test_strict_text_coercion_fails_on_words(spark):
    df = spark.createDataFrame([("two",)], "t string")
    with pytest.raises(Exception, match="not a number"):
        df.select(text_to_long_strict(F.col("t"), "quantity")).collect()


def test_record_hash_separates_near_rows(spark):
    rows = [
        ("a", None, dt.datetime(2024, 1, 1)),
        (None, "a", dt.datetime(2024, 1, 1)),
        ("", None, dt.datetime(2024, 1, 1)),
        ("a", None, dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        ("a", None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "x string, y string, t timestamp_ntz")
    hashes = [r[0] for r in df.select(record_hash(["x", "y", "t"])).collect()]
    assert len(set(hashes[:4])) == 4
    assert hashes[0] == hashes[4]


def test_date_spine_excludes_end_and_allows_empty(spark):
    df = spark.createDataFrame([(0, 172800, 86400), (100, 100, 86400), (200, 100, 1)], "s long, e long, st long")
    got = [r[0] for r in df.select(date_spine("s", "e", "st")).collect()]
    assert got == [[dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2)], [], []]


def test_run_stamp_and_text_drop_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 6, 0, 5, 900000),)], "t timestamp_ntz")
    assert tuple(df.select(run_stamp("t"), timestamp_text("t")).first()) == (
        "2025-03-01_06-00-05",
        "2025-03-01 06:00:05",
    )
