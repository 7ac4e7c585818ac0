"""Incremental jobs on small rows: late arrivals, repeated batches, changed and returning customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.plans import customer_history as H
from starforge.plans import sales_increments as I


def _payments(spark, ids):
    rows = [(i, 7, i * 10 if i else None, Decimal("2.50"), dt.datetime(2026, 1, 1 + i)) for i in ids]
    return spark.createDataFrame(rows, I.PAYMENT)


def test_payment_waits_for_its_rental_and_stock(spark, scratch):
    path = f"{scratch}/star"
    first = I.load_batch(spark, path, {"payment": _payments(spark, [0, 1, 2])})
    assert first.count() == 0
    rentals = spark.createDataFrame([(10, 100), (10, 100), (20, 200)], I.RENTAL)
    I.load_batch(spark, path, {"rental": rentals})
    second = I.load_batch(spark, path, {"inventory": spark.createDataFrame([(100, 5, 1)], I.INVENTORY)})
    assert [tuple(r) for r in second.collect()] == [(1, 20260102, 7, 5, 1, Decimal("2.50"))]
    # The same payments again, with the missing stock row: one row enters, the other keeps its key.
    again = {"payment": _payments(spark, [1, 2, 2]), "inventory": spark.createDataFrame([(200, 6, 1)], I.INVENTORY)}
    third = I.load_batch(spark, path, again)
    assert sorted((r.sales_key, r.movie_key) for r in third.collect()) == [(1, 5), (2, 6)]
    assert sorted(r.date_key for r in I.dimension(spark, path, "dim_date").collect()) == [20260101, 20260102, 20260103]


def _customers(spark, *emails):
    """Made-up customers 1, 2, ... with these addresses; ``'-'`` leaves one out."""
    rows = [(i, e) for i, e in enumerate(emails, 1) if e != "-"]
    known = spark.createDataFrame(rows, "customer_id bigint, email string")
    types = dict(field.split() for field in H.SCHEMA.split(", "))
    return known.select(*[c if c in known.columns else F.lit(None).cast(types[c]).alias(c) for c in H.DETAILS])


def test_customer_versions(spark, scratch):
    path = f"{scratch}/customers"
    days = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    snapshots = [_customers(spark, "a", None, "c"), _customers(spark, "b", None, "-"), _customers(spark, "a", None, "c")]
    for day, snapshot in zip(days, snapshots):
        history = H.load_snapshot(spark, path, snapshot, day)
    end = H.STILL_VALID
    found = sorted((r.customer_id, r.start_date, r.end_date, r.email) for r in history.collect())
    assert found == [
        (1, days[0], days[1], "a"), (1, days[1], days[2], "b"), (1, days[2], end, "a"),
        (2, days[0], end, None),
        (3, days[0], days[1], "c"), (3, days[2], end, "c"),
    ]
    assert history.select("customer_key").distinct().count() == 6
    again = H.load_snapshot(spark, path, snapshots[-1], days[-1])
    assert sorted(again.collect(), key=str) == sorted(history.collect(), key=str)
    with pytest.raises(ValueError):
        H.load_snapshot(spark, path, snapshots[0], days[1])
