"""Loads that must refuse bad data and write nothing, and loads that must be rerunnable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import sales_star
from starforge.sources.catalog import RENTAL_TABLES, read_tables
from starforge.sources.published import PublishedTables


def _copy_dataset(spark, src: str, dst: str, change=None):
    for name, df in read_tables(spark, src, RENTAL_TABLES).items():
        if change and name in change:
            df = change[name](df)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def test_star_with_duplicate_customer_is_refused_and_not_written(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    # Plant a duplicate renter (same customer id twice).
    _copy_dataset(spark, sf0001, src, {"renter": lambda df: df.unionByName(df.limit(1))})
    target = os.path.join(scratch, "star")
    with pytest.raises(sales_star.ConstraintViolation) as err:
        sales_star.load_sales_star(read_tables(spark, src, RENTAL_TABLES), target)
    kinds = {(f["table_name"], f["finding"]) for f in err.value.findings}
    assert ("dim_customer", "duplicate_key") in kinds
    assert not os.path.exists(target)


def test_star_with_orphan_fact_key_is_reported(spark, sf0001, scratch):
    src = os.path.join(scratch, "src2")
    # Plant a payment by a customer who is not in the renter table.
    _copy_dataset(spark, sf0001, src, {
        "payment": lambda df: df.unionByName(df.limit(1).withColumn("customer_id", F.lit(10**12)).withColumn("payment_id", F.lit(10**12)))
    })
    star = sales_star.build_sales_star(read_tables(spark, src, RENTAL_TABLES))
    found = {(r.table_name, r.column_name, r.finding, r.n) for r in sales_star.star_constraint_report(star).collect()}
    assert ("fact_sales", "customer_key", "orphan", 1) in found


def test_star_rerun_replaces(spark, sf0001, scratch):
    target = os.path.join(scratch, "star2")
    t = read_tables(spark, sf0001, RENTAL_TABLES)
    first = sales_star.load_sales_star(t, target).fact_sales
    n = first.count()
    fewer = t | {"payment": t["payment"].where("payment_id % 2 = 0")}
    second = sales_star.load_sales_star(fewer, target).fact_sales
    assert 0 < second.count() < n == first.count()  # a query on the first star can still finish
    current = PublishedTables(spark, target).current()
    assert list(current) == list(sales_star.STAR_TABLES)
    assert sorted(current["fact_sales"].collect()) == sorted(second.collect())


def test_reports_read_the_loaded_star(spark, sf0001, scratch):
    src = os.path.join(scratch, "src3")
    _copy_dataset(spark, sf0001, src)
    fact = sales_star.sales_star_load(spark, src, as_of="2026-07-01")
    star = sales_star.saved_star(spark, src)
    assert star.fact_sales.inputFiles() == fact.inputFiles()
    assert [str(r[0]) for r in star.dim_store.select("start_date").distinct().collect()] == ["2026-07-01"]
    assert sales_star.sales_star_load(spark, src).inputFiles() != fact.inputFiles()
    assert sales_star.saved_star(spark, src).fact_sales.inputFiles() != fact.inputFiles()


def test_unfinished_and_other_versions_stay_hidden(spark, scratch):
    published = PublishedTables(spark, os.path.join(scratch, "set"))
    assert published.current() is None
    published.publish({"a": spark.range(1), "b": spark.range(2)}, "one")
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception):
        published.publish({"a": spark.range(9), "b": broken})
    assert {name: rows.count() for name, rows in published.current().items()} == {"a": 1, "b": 2}
    published.publish({"a": spark.range(5)}, "two")
    assert {name: rows.count() for name, rows in published.current().items()} == {"a": 5}
    assert published.current("one")["b"].count() == 2 and published.current("three") is None
