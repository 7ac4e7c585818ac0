"""Calendar and conversion expressions, including the traps of format patterns and weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import calendar_parts, date_key, epoch_ms_to_timestamp, is_weekend, weekday_sunday_zero
from starforge.functions.text import text_to_number


def test_date_key_uses_day_of_month(spark):
    df = spark.createDataFrame([(dt.date(2017, 2, 15),)], "d date")
    assert df.select(date_key(F.col("d"))).first()[0] == 20170215


def test_epoch_ms_drops_milliseconds(spark):
    df = spark.createDataFrame([(1700000000100,), (1700000000796,)], "ms long")
    got = {r[0] for r in df.select(epoch_ms_to_timestamp(F.col("ms"))).collect()}
    assert got == {dt.datetime(2023, 11, 14, 22, 13, 20)}


def test_sunday_weekday_week_and_year(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    row = df.select(
        is_weekend(F.col("d")).alias("weekend"), weekday_sunday_zero(F.col("d")).alias("weekday"), *calendar_parts(F.col("d"))
    ).first()
    assert row.weekend is True and row.weekday == 0 and row.week == 52 and row.year == 2017


def test_weekend_false_for_null_and_weekday(spark):
    df = spark.createDataFrame([(None,), (dt.date(2017, 1, 4),)], "d date")
    assert [r[0] for r in df.select(is_weekend(F.col("d"))).collect()] == [False, False]


def test_text_to_number_blank_is_null_and_bad_text_is_null(spark):
    df = spark.createDataFrame([("39",), ("",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(text_to_number(F.col("t"), "bigint")).collect()] == [39, None, None, None]
