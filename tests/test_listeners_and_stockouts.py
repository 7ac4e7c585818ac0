"""Stockouts, the upgrade funnel and recommendations on small tables with known answers."""

from __future__ import annotations

import datetime as dt

from starforge.plans.listeners import advert_funnel, retention
from starforge.plans.stockouts import stockouts


def at(day, hour=0):
    return dt.datetime(2020, 3, day, hour)


def test_stockouts(spark):
    stock = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, 9, 2), (5, 9, 2)], "inventory_id long, film_id long, store_id long")
    rows = [
        (1, at(1), at(5)), (2, at(2), at(3)),  # both copies out for a day
        (2, at(3), at(4)),  # rented again at the moment of its return: the same stockout goes on
        (2, at(4, 12), at(4, 18)), (2, at(4, 12), at(4, 12)),  # a second stockout; no time at all
        (3, at(1), None), (3, at(6), at(7)), (3, at(6, 12), at(9)),  # never returned, then overlapping rentals
        (4, at(1), at(9)),  # the other copy stays in
        (99, at(1), at(10)), (99, at(10), at(11)),  # an unknown copy, which still ends the period
    ]
    rented = spark.createDataFrame(rows, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    day = 86400.0
    found = {tuple(r) for r in stockouts(rented, stock).select("store_id", "film_id", "copies", "stockouts", "seconds", "longest_seconds").collect()}
    assert found == {(1, 7, 2, 2, 2.25 * day, 2 * day), (1, 8, 1, 1, 8 * day, 8 * day)}
    assert stockouts(rented.limit(0), stock).count() == 0


def log(spark, rows):
    return spark.createDataFrame(rows, "user_id string, page string, ts long")


def test_funnel_needs_its_steps_in_order(spark):
    day = 86_400_000
    events = log(spark, [
        ("1", "Roll Advert", 5), ("1", "Upgrade", 6), ("1", "Submit Upgrade", day),  # all the way
        ("2", "Upgrade", 1), ("2", "Roll Advert", 5), ("2", "Submit Upgrade", 7), ("2", "Upgrade", 9),  # upgraded before the page
        ("3", "Roll Advert", 5), ("3", "Upgrade", 5),  # at the same moment
        ("4", "Roll Advert", day), ("4", "Roll Advert", day), ("", "Roll Advert", 5), (None, "Roll Advert", 5), ("5", "Upgrade", 5),
    ])
    found = [tuple(r) for r in advert_funnel(events).orderBy("day").collect()]
    assert found == [(dt.date(1970, 1, 1), 3, 2, 1), (dt.date(1970, 1, 2), 1, 0, 0)]


def test_retention_by_week(spark):
    week = 7 * 86_400_000
    plays = [("1", 0), ("1", 1), ("1", 2 * week), ("2", 0), ("3", 4 * 86_400_000), ("3", week), ("", 0)]  # day 4 is a Monday
    found = {tuple(r) for r in retention(log(spark, [(u, "NextSong", t) for u, t in plays])).collect()}
    assert found == {
        (dt.date(1969, 12, 29), 0, 2, 1.0), (dt.date(1969, 12, 29), 2, 1, 0.5), (dt.date(1970, 1, 5), 0, 1, 1.0),
    }
