"""Calendar expressions for date and time dimensions.

The date key is computed arithmetically (year * 10000 + month * 100 + day) rather than with a
format pattern: in Spark's datetime patterns ``DD`` is the day of the *year*, so a pattern
written ``yyyyMMDD`` would silently produce keys such as 20170246 for 15 February 2017.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """Calendar day as an integer yyyymmdd, e.g. 2017-02-15 -> 20170215."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday, false otherwise (also false for a null date)."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def weekday_sunday_zero(ts: Column) -> Column:
    """Day of week numbered Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp, truncated to the whole second.

    ``1970-01-01 00:00:00 + floor(ms / 1000)`` seconds. Integer division drops the
    milliseconds, so two events within the same second map to the same time row.
    """
    seconds = F.floor(ms / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def calendar_parts(ts: Column, prefix: str = "") -> list[Column]:
    """Year, quarter, month, day of month and ISO week as ``smallint`` columns.

    The ISO week sits beside the calendar year (1 January 2017 is in week 52 of 2016 but keeps
    year 2017), as in the date dimension this feeds; (year, week) is therefore not a key.
    """
    return [
        F.year(ts).cast("smallint").alias(f"{prefix}year"),
        F.quarter(ts).cast("smallint").alias(f"{prefix}quarter"),
        F.month(ts).cast("smallint").alias(f"{prefix}month"),
        F.dayofmonth(ts).cast("smallint").alias(f"{prefix}day"),
        F.weekofyear(ts).cast("smallint").alias(f"{prefix}week"),
    ]
