"""Keeps a saved sales star up to date from batches of payments, rentals and stock.

The three tables may arrive in any split and order. A payment whose rental or inventory row hasn't
arrived waits and enters the fact in the batch that brings it. Sales keys are given once and never change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import surrogate_keys
from starforge.plans import sales_star as S
from starforge.session import ensure_checkpointing
from starforge.sources.batches import BatchFolder

PAYMENT = "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz"
RENTAL = "rental_id bigint, inventory_id bigint"
INVENTORY = "inventory_id bigint, film_id bigint, store_id bigint"
FACT = (
    "sales_key bigint, payment_id bigint, date_key int, customer_key bigint, movie_key bigint, "
    "store_key bigint, sales_amount decimal(5,2)"
)
FACT_COLUMNS = ("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _write_dimensions(saved: BatchFolder, batch: int, arrived: Mapping[str, DataFrame]) -> None:
    """Save each dimension whose source tables are in the batch."""
    has = arrived.keys()
    if "payment" in has:
        saved.write("dim_date", batch, S.build_dim_date(arrived["payment"]))
    if {"renter", "address", "city"} <= has:
        saved.write("dim_customer", batch, S.build_dim_customer(arrived["renter"], arrived["address"], arrived["city"]))
    if {"film", "film_language"} <= has:
        saved.write("dim_movie", batch, S.build_dim_movie(arrived["film"], arrived["film_language"]))
    if {"store", "staff", "address", "city"} <= has:
        saved.write("dim_store", batch, S.build_dim_store(arrived["store"], arrived["staff"], arrived["address"], arrived["city"]))


def load_batch(spark: SparkSession, path: str, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Apply the tables in ``arrived`` to the star under ``path``; returns its sales fact.

    ``payment``, ``rental`` and ``inventory`` hold new rows, any other table is complete. A batch that
    comes twice, or again after a stop, adds no row twice. Payments without a rental id never enter.
    """
    saved = BatchFolder(spark, path)
    done = saved.last()
    batch = done + 1
    _write_dimensions(saved, batch, arrived)
    for name, schema in (("rental", RENTAL), ("inventory", INVENTORY)):
        if name in arrived:
            saved.write(name, batch, arrived[name].select(*_names(schema)))

    waiting = saved.read("waiting", PAYMENT, first=done, last=done).drop("batch")
    fact = saved.read("fact_sales", FACT, last=done)
    if "payment" in arrived:
        payments = waiting.unionByName(arrived["payment"].select(*_names(PAYMENT))).where("rental_id IS NOT NULL")
        ensure_checkpointing(spark)
        waiting = payments.dropDuplicates(["payment_id"]).join(fact.select("payment_id"), "payment_id", "left_anti").checkpoint()

    # A payment that has waited was compared with the earlier rentals; only new stock gives these another chance.
    first = 1 if arrived.keys() & {"payment", "inventory"} else batch
    rental = saved.read("rental", RENTAL, first=first, last=batch).drop("batch").dropDuplicates(["rental_id"])
    inventory = saved.read("inventory", INVENTORY, last=batch).drop("batch").dropDuplicates(["inventory_id"])
    next_key = (fact.agg(F.max("sales_key")).first()[0] or 0) + 1
    saved.write("fact_sales", batch, surrogate_keys(S.sales_rows(waiting, rental, inventory), "sales_key", start=next_key))
    added = saved.read("fact_sales", FACT, first=batch, last=batch).select("payment_id")
    saved.write("waiting", batch, waiting.join(added, "payment_id", "left_anti"))
    saved.commit(batch)
    return saved.read("fact_sales", FACT, last=batch).select(*FACT_COLUMNS)


def sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact of the committed batches."""
    saved = BatchFolder(spark, path)
    return saved.read("fact_sales", FACT, last=saved.last()).select(*FACT_COLUMNS)


def dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A dimension as the committed batches leave it: dates add up, the others are replaced whole."""
    rows = spark.read.parquet(f"{path}/{name}").where(F.col("batch") <= BatchFolder(spark, path).last())
    if name == "dim_date":
        return rows.drop("batch").distinct()
    newest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == newest).drop("batch")
