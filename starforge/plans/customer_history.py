"""Customer details with validity dates: one row per version of a customer.

Each load compares a full snapshot of the customers with the versions that are still open. A version
whose values are unchanged stays open and keeps its key; one that changed or disappeared ends on the
snapshot's date; new values begin a version. The snapshot of any loaded date is therefore exactly the
versions with ``start_date <= date < end_date``, and past sales can be read with the details of their day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import surrogate_keys
from starforge.sources.batches import BatchFolder

DETAILS = (
    "customer_id", "first_name", "last_name", "email", "address", "address2", "district", "city",
    "country", "postal_code", "phone", "active", "create_date",
)
COLUMNS = ("customer_key", *DETAILS, "start_date", "end_date")
SCHEMA = (
    "customer_key bigint, customer_id bigint, first_name string, last_name string, email string, "
    "address string, address2 string, district string, city string, country string, "
    "postal_code string, phone string, active smallint, create_date timestamp_ntz, "
    "start_date date, end_date date"
)
STILL_VALID = dt.date(9999, 12, 31)


def apply_snapshot(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the customers of ``day`` are compared with it.

    Text is compared exactly and nulls are equal. When a day is loaded again with other values, the
    versions that its first load began and the second doesn't hold are dropped: they were never valid.
    """
    now = snapshot.select(*DETAILS).distinct()
    is_open = F.col("end_date") == F.lit(STILL_VALID)
    current = history.where(is_open)
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in DETAILS])

    seen = current.alias("old").join(now.withColumn("seen", F.lit(True)).alias("new"), same, "left").select(
        *[F.col(f"old.{c}") for c in COLUMNS if c != "end_date"],
        F.when(F.col("new.seen"), F.lit(STILL_VALID)).otherwise(F.lit(day)).alias("end_date"),
    )
    next_key = (history.agg(F.max("customer_key")).first()[0] or 0) + 1
    begun = surrogate_keys(now.alias("new").join(current.alias("old"), same, "left_anti"), "customer_key", start=next_key)
    begun = begun.withColumns({"start_date": F.lit(day), "end_date": F.lit(STILL_VALID)})
    versions = history.where(~is_open).select(*COLUMNS).unionByName(seen).unionByName(begun)
    return versions.where("start_date < end_date")


def customer_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions saved under ``path``."""
    saved = BatchFolder(spark, path)
    last = saved.last()
    return saved.read("dim_customer", SCHEMA, first=last, last=last).select(*COLUMNS)


def load_snapshot(spark: SparkSession, path: str, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Bring the history under ``path`` up to ``day``; days are loaded in order.

    Loading the latest day again changes nothing. Queries that read the history during a load keep
    reading the state before it.
    """
    history = customer_history(spark, path)
    later = (F.col("start_date") > F.lit(day)) | (F.col("end_date").between(F.lit(day + dt.timedelta(1)), F.lit(STILL_VALID - dt.timedelta(1))))
    if not history.where(later).isEmpty():
        raise ValueError(f"a snapshot later than {day} is already loaded")
    saved = BatchFolder(spark, path)
    batch = saved.last() + 1
    saved.write("dim_customer", batch, apply_snapshot(history, snapshot, day))
    saved.commit(batch)
    return customer_history(spark, path)
