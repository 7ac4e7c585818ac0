"""Normal forms on the small music-store example, whose answers are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.operators import remodel
from starforge.operators.validate import multiset_difference

BASKETS = [
    (1, "Amanda", "Sam", 2000, ["Rubber Soul", "Let it Be"]),
    (2, "Toby", "Sam", 2000, ["My Generation"]),
    (3, "Max", "Bob", 2018, ["Meet the Beatles", "Help!"]),
]
SCHEMA = "transaction_id long, customer_name string, cashier_name string, year int, albums_purchased array<string>"


def test_first_second_third_normal_form(spark):
    baskets = spark.createDataFrame(BASKETS, SCHEMA)
    first = remodel.normalize_1nf(baskets, "albums_purchased", "album_name")
    assert first.count() == 5
    parent, child = remodel.normalize_2nf(
        first, "transaction_id", ["customer_name", "cashier_name", "year"], ["album_name"], "album_id"
    )
    assert sorted(map(tuple, parent.collect())) == [
        (1, "Amanda", "Sam", 2000), (2, "Toby", "Sam", 2000), (3, "Max", "Bob", 2018)
    ]
    assert sorted(map(tuple, child.collect())) == [
        (1, 1, "Rubber Soul"), (2, 1, "Let it Be"), (3, 2, "My Generation"),
        (4, 3, "Meet the Beatles"), (5, 3, "Help!"),
    ]
    parent3, lookup = remodel.normalize_3nf(parent, "cashier_name", "cashier_id", "employee_name", "transaction_id")
    assert sorted(map(tuple, parent3.collect())) == [(1, "Amanda", 1, 2000), (2, "Toby", 1, 2000), (3, "Max", 2, 2018)]
    assert sorted(map(tuple, lookup.collect())) == [(1, "Sam"), (2, "Bob")]
    rejoined = (
        parent3.join(child, "transaction_id")
        .join(lookup.withColumnRenamed("cashier_id", "_id"), F.col("cashier_id") == F.col("_id"))
        .select("transaction_id", "customer_name", F.col("employee_name").alias("cashier_name"), "year", "album_name")
    )
    cols = ["transaction_id", "customer_name", "cashier_name", "year", "album_name"]
    assert multiset_difference(rejoined, first.select(*cols), "rejoin", "1nf", cols).count() == 0


def test_empty_and_null_lists_keep_one_row(spark):
    rows = [(1, "A", "S", 2000, []), (2, "B", "S", 2000, None), (3, "C", "S", 2000, ["x", "x"])]
    first = remodel.normalize_1nf(spark.createDataFrame(rows, SCHEMA), "albums_purchased", "album_name")
    got = sorted((r.transaction_id, r.position, r.album_name) for r in first.collect())
    assert got == [(1, None, None), (2, None, None), (3, 0, "x"), (3, 1, "x")]


def test_lookup_numbering_follows_first_appearance_and_skips_nulls(spark):
    parent = spark.createDataFrame(
        [(5, "Bob"), (2, "Sam"), (9, None), (7, "Sam"), (1, "Zed")], "transaction_id long, cashier_name string"
    )
    new_parent, lookup = remodel.normalize_3nf(parent, "cashier_name", "cashier_id", "employee_name", "transaction_id")
    assert sorted(map(tuple, lookup.collect())) == [(1, "Zed"), (2, "Sam"), (3, "Bob")]
    assert dict((r.transaction_id, r.cashier_id) for r in new_parent.collect())[9] is None
