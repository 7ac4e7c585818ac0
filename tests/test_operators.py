"""Surrogate keys, OLAP helpers and validation checks on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.operators import validate as V
from starforge.operators.keys import surrogate_keys
from starforge.operators.olap import cube_sets, grouping_sets_sum, rollup_sets


def test_surrogate_keys_gapless_and_repeatable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    a = surrogate_keys(df.repartition(7), "k", order=["v"], start=1)
    b = surrogate_keys(df.repartition(3), "k", order=["v"], start=1)
    ra = sorted((r.v, r.k) for r in a.collect())
    assert ra == sorted((r.v, r.k) for r in b.collect())
    assert [k for _, k in ra] == list(range(1, 5001))


def test_surrogate_keys_without_order_are_unique_from_start(spark):
    keys = sorted(r.k for r in surrogate_keys(spark.range(0, 1234).repartition(5), "k", start=0).collect())
    assert keys == list(range(0, 1234))


def test_rollup_keeps_real_null_apart_from_subtotal(spark):
    rows = [("A", "x", Decimal("1.00")), ("A", None, Decimal("2.00")), ("B", "y", Decimal("4.00"))]
    df = spark.createDataFrame(rows, "a string, b string, m decimal(5,2)")
    out = grouping_sets_sum(df, ["a", "b"], rollup_sets(["a", "b"]), "m").collect()
    got = sorted(((r.a, r.b, r.grouping_id, float(r.revenue)) for r in out), key=str)
    assert ("A", None, 0, 2.0) in got and ("A", None, 1, 3.0) in got and (None, None, 3, 7.0) in got


def test_cube_equals_all_grouping_sets(spark):
    df = spark.createDataFrame([("a", 1, Decimal("1.5")), ("b", 2, Decimal("2.5"))], "x string, y int, m decimal(5,2)")
    cube = grouping_sets_sum(df, ["x", "y"], cube_sets(["x", "y"]), "m")
    sets = grouping_sets_sum(df, ["x", "y"], [[], ["x"], ["y"], ["x", "y"]], "m")
    assert V.multiset_difference(cube, sets, "cube", "sets", cube.columns).count() == 0
    assert cube.count() == 7


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "Ann", 40000, Decimal("1000.00")), (1, "A" * 26, 3, Decimal("1.00")), (2, None, 5, None)],
        "id long, name string, small int, money decimal(10,2)",
    )
    assert [(r.id, r.n) for r in V.duplicate_keys(df, ["id"]).collect()] == [(1, 2)]
    assert [tuple(r) for r in V.count_nulls(df, ["id", "name"]).collect()] == [("name", 1)]
    assert [tuple(r) for r in V.count_too_long(df, {"name": 25}).collect()] == [("name", 1)]
    got = sorted(tuple(r) for r in V.count_out_of_range(df, {"small": "smallint", "money": "decimal(5,2)"}).collect())
    assert got == [("money", 1), ("small", 1)]
    parent = spark.createDataFrame([(2,)], "id long")
    assert sorted(r.id for r in V.orphans(df, parent, "id", "id").collect()) == [1, 1]


def test_schema_profile(spark):
    df = spark.createDataFrame([("ab", 1, dt.date(2020, 1, 1)), (None, None, None)], "s string, i int, d date")
    rows = {r.column_name: r for r in V.schema_profile("t", df).collect()}
    assert rows["s"].data_type == "string" and rows["s"].max_length == 2 and rows["s"].null_count == 1
    assert rows["i"].max_length is None and rows["d"].data_type == "date"
