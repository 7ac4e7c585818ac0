"""Answers follow changed source files, and ids, numbers and paths keep their meaning at the edges."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.functions.text import text_to_number
from starforge.operators.keys import surrogate_keys
from starforge.operators.olap import cube_sets, grouping_sets_sum
from starforge.plans import rental_reports
from starforge.sources.catalog import RENTAL_TABLES
from starforge.sources.files import relative_path


def test_totals_follow_changed_payments(spark, sf0001, scratch):
    for name in RENTAL_TABLES:
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    before = rental_reports.grand_total(spark, scratch)
    first = before.first()[0]
    payments = pq.read_table(f"{sf0001}/payment.parquet")
    pq.write_table(payments.slice(0, len(payments) // 2), f"{scratch}/new.parquet")
    os.replace(f"{scratch}/new.parquet", f"{scratch}/payment.parquet")
    after = rental_reports.grand_total(spark, scratch).first()[0]
    assert 0 < after < first
    assert before.first()[0] == first  # a query prepared earlier still reads its own star


def test_empty_table_has_a_grand_total(spark):
    empty = spark.createDataFrame([], "a string, b int, m decimal(5,2)")
    rows = grouping_sets_sum(empty, ["a", "b"], cube_sets(["a", "b"]), "m").collect()
    assert [tuple(r) for r in rows] == [(None, None, 3, None)]


def test_whole_numbers_in_any_spelling(spark):
    texts = ["39", "39.0", "3.9E1", "39.5", "x", "", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(text_to_number(F.col("t"), "int")).collect()] == [39, 39, 39, None, None, None, None, None]


def test_path_below_a_root_whose_name_recurs(spark):
    df = spark.createDataFrame([("file:/data/log/data/x.json",)], "p string")
    assert df.select(relative_path(F.col("p"), "/data")).first()[0] == "log/data/x.json"


def test_surrogate_keys_over_thousands_of_partitions(spark):
    keyed = surrogate_keys(spark.range(0, 4000, 1, 2000), "key")
    assert keyed.agg(F.min("key"), F.max("key"), F.countDistinct("key")).first() == (1, 4000, 4000)
