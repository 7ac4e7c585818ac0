"""Rental reports on a small made-up store with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starforge.plans import rental_reports

NOW = dt.datetime(2026, 1, 1)
CITIES = ["Aden", "Bern", "Cork"]  # of renters 1, 2 and 3
FILMS = [("UP", "PG"), ("ICE", "PG-13"), ("WAR", "R")]
# (day of March, renter, film, amount)
PAID = [(1, 1, 1, 5), (1, 2, 1, 4), (15, 2, 2, 9), (15, 3, 2, 3), (30, 3, 1, 2), (2, 1, 2, 7), (1, 1, 3, 8)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    tables = {
        "payment": ("payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz",
                    [(i, who, 1, i, Decimal(paid), dt.datetime(2026, 3, day)) for i, (day, who, _, paid) in enumerate(PAID)]),
        "rental": ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, staff_id long",
                   [(i, NOW, film, who, 1) for i, (_, who, film, _) in enumerate(PAID)]),
        "inventory": ("inventory_id long, film_id long, store_id long", [(i, i, 1) for i in (1, 2, 3)]),
        "film": ("film_id long, title string, description string, release_year int, language_id int, original_language_id int, "
                 "rental_duration int, length int, rating string, special_features array<string>",
                 [(i, title, None, 2000, 1, None, 3, 90, rating, []) for i, (title, rating) in enumerate(FILMS, 1)]),
        "film_language": ("language_id int, name string", [(1, "English")]),
        "renter": ("customer_id long, store_id long, first_name string, last_name string, email string, address_id long, create_date date, active int",
                   [(i, 1, "A", "B", None, i, NOW.date(), 1) for i in (1, 2, 3)]),
        "address": ("address_id long, address string, address2 string, district string, city_id long, postal_code string, phone string",
                    [(i, "x", None, "d", i, None, "1") for i in (1, 2, 3)]),
        "city": ("city_id long, city string, country string", [(i, c, "Land") for i, c in enumerate(CITIES, 1)]),
        "store": ("store_id long, manager_staff_id long, address_id long", [(1, 1, 1)]),
        "staff": ("staff_id long, first_name string, last_name string", [(1, "M", "N")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return [(*r[:-1], int(r[-1])) for r in df.collect()]


def test_dice_keeps_the_two_cities_with_most_revenue(spark, store):
    # Aden paid 20, Bern 13 and Cork 5.
    assert rows_of(rental_reports.olap_dice(spark, store)) == [(15, "PG-13", "Bern", 9), (1, "PG", "Aden", 5), (1, "PG", "Bern", 4)]
    assert rows_of(rental_reports.olap_dice(spark, store, cities=["Cork"])) == [(15, "PG-13", "Cork", 3), (30, "PG", "Cork", 2)]
    assert rows_of(rental_reports.olap_dice(spark, store, cities=[])) == []


def test_first_revenue_rows(spark, store):
    assert rows_of(rental_reports.revenue_3nf(spark, store, k=3)) == [("ICE", 3, "Bern", 9), ("WAR", 3, "Aden", 8), ("ICE", 3, "Aden", 7)]
    assert rental_reports.revenue_3nf(spark, store).count() == 7
