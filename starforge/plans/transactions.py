"""Purchase baskets: nested -> 1NF -> 2NF -> 3NF, rejoined; and pre-joined wide tables.

Baskets are built from the rental export: one transaction per renter and calendar day,
identified by its smallest rental id, listing the rented films' titles in rental order.
A basket is one customer's rentals on one day, so its list stays small; the grouping that
builds it is a partial + final aggregation on (customer, day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import remodel
from starforge.operators.olap import money_sum
from starforge.operators.validate import multiset_difference
from starforge.session import new_work_dir
from starforge.sources.catalog import read_tables

TRANSACTION_COLUMNS = ("transaction_id", "customer_name", "cashier_name", "year")


def basket_rentals(t: dict[str, DataFrame]) -> DataFrame:
    """Each rental with its basket key (renter, day) and film title."""
    r = t["rental"].select("rental_id", "customer_id", "inventory_id", "staff_id",
                           F.to_date("rental_date").alias("day"))
    titles = t["inventory"].select("inventory_id", "film_id").join(
        t["film"].select("film_id", "title"), "film_id"
    )
    return r.join(titles, "inventory_id", "left")


def transaction_membership(rentals: DataFrame) -> DataFrame:
    """rental_id -> transaction_id (the smallest rental id of its renter-day)."""
    firsts = rentals.groupBy("customer_id", "day").agg(F.min("rental_id").alias("transaction_id"))
    return rentals.join(firsts, ["customer_id", "day"]).select("rental_id", "transaction_id")


def build_baskets(t: dict[str, DataFrame]) -> DataFrame:
    """Nested baskets: (transaction_id, customer_name, cashier_name, year, albums_purchased)."""
    rentals = basket_rentals(t)
    grouped = rentals.groupBy("customer_id", "day").agg(
        F.min_by("staff_id", "rental_id").alias("staff_id"),
        F.min("rental_id").alias("transaction_id"),
        F.sort_array(F.collect_list(F.struct("rental_id", "title"))).alias("_items"),
    )
    names = t["renter"].select(
        "customer_id", F.concat_ws(" ", "first_name", "last_name").alias("customer_name")
    )
    cashiers = t["staff"].select("staff_id", F.col("first_name").alias("cashier_name"))
    return (
        grouped.join(names, "customer_id", "left").join(cashiers, "staff_id", "left")
        .select(
            "transaction_id", "customer_name", "cashier_name",
            F.year("day").cast("int").alias("year"),
            F.transform("_items", lambda x: x["title"]).alias("albums_purchased"),
        )
    )


@dataclass(frozen=True)
class NormalForms:
    first: DataFrame
    transactions_2nf: DataFrame
    albums: DataFrame
    transactions_3nf: DataFrame
    cashiers: DataFrame


def normalize(baskets: DataFrame) -> NormalForms:
    first = remodel.normalize_1nf(baskets, "albums_purchased", "album_name")
    parent2, albums = remodel.normalize_2nf(
        first, "transaction_id", ["customer_name", "cashier_name", "year"], ["album_name"], "album_id"
    )
    parent3, cashiers = remodel.normalize_3nf(
        parent2, "cashier_name", "cashier_id", "employee_name", "transaction_id"
    )
    lookup = cashiers.withColumnRenamed("cashier_id", "employee_id")
    return NormalForms(first, parent2, albums, parent3, lookup)


def rejoin(forms: NormalForms) -> DataFrame:
    """The 3NF parts joined back: parent + albums on transaction, + cashier lookup (kept when null)."""
    return (
        forms.transactions_3nf.join(forms.albums, "transaction_id")
        .join(forms.cashiers.withColumnRenamed("employee_id", "cashier_id"), "cashier_id", "left")
        .select("transaction_id", "customer_name", "cashier_id",
                F.col("employee_name").alias("cashier_name"), "year", "album_id", "album_name")
    )


def rejoin_differences(forms: NormalForms) -> DataFrame:
    """Rows whose copies differ between the rejoined 3NF parts and the 1NF table."""
    cols = ["transaction_id", "customer_name", "cashier_name", "year", "album_name"]
    return multiset_difference(rejoin(forms).select(*cols), forms.first.select(*cols), "rejoin", "1nf", cols)


def basket_amounts(t: dict[str, DataFrame], rentals: DataFrame) -> DataFrame:
    """Per transaction, the sum of payments for any of its rentals (absent when none)."""
    members = transaction_membership(rentals)
    paid = t["payment"].select("rental_id", "amount").join(members, "rental_id")
    return paid.groupBy("transaction_id").agg(money_sum("amount").alias("amount_spent"))


def _sources(spark, source_dir):
    return read_tables(spark, source_dir, ("rental", "inventory", "film", "renter", "staff", "payment"))


def _forms(spark, source_dir) -> NormalForms:
    """Normal forms of the baskets, which are built and saved once for all of them."""
    folder = new_work_dir(spark, "baskets")
    build_baskets(_sources(spark, source_dir)).write.parquet(folder)
    return normalize(spark.read.parquet(folder))


# ---- (spark, source_dir) entry points ---------------------------------------------------


def normalize_1nf(spark: SparkSession, source_dir: str) -> DataFrame:
    baskets = build_baskets(_sources(spark, source_dir))
    return remodel.normalize_1nf(baskets, "albums_purchased", "album_name")


def normalize_2nf(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered albums child table; the transactions parent is written beside it."""
    forms = _forms(spark, source_dir)
    out = new_work_dir(spark, "normal_forms")
    forms.transactions_2nf.write.mode("overwrite").parquet(f"{out}/transactions_2nf")
    return forms.albums


def normalize_3nf(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 3NF transactions; the cashier lookup is written beside it."""
    forms = _forms(spark, source_dir)
    out = new_work_dir(spark, "normal_forms")
    forms.cashiers.write.mode("overwrite").parquet(f"{out}/cashiers")
    return forms.transactions_3nf


def lossless_rejoin(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejoin_differences(_forms(spark, source_dir))


def transactions_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write 1NF, 2NF and 3NF tables, check the rejoin against 1NF, return the rejoin."""
    forms = _forms(spark, source_dir)
    out = new_work_dir(spark, "normal_forms")
    tables = {
        "transactions_1nf": forms.first,
        "transactions_2nf": forms.transactions_2nf,
        "albums": forms.albums,
        "transactions_3nf": forms.transactions_3nf,
        "cashiers": forms.cashiers,
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    saved = NormalForms(*[spark.read.parquet(f"{out}/{n}") for n in tables])
    rejoin_differences(saved).write.mode("overwrite").parquet(f"{out}/rejoin_differences")
    return rejoin(saved)


def transactions_denormalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the amounts and cashier-sales wide tables and sales per cashier; return cashier sales."""
    t = _sources(spark, source_dir)
    forms = _forms(spark, source_dir)
    amounts = basket_amounts(t, basket_rentals(t))
    out = new_work_dir(spark, "wide_tables")
    wide_amounts = forms.transactions_2nf.join(amounts, "transaction_id", "left").select(
        "transaction_id", "customer_name", "amount_spent"
    )
    cashier_sales = forms.transactions_3nf.join(amounts, "transaction_id", "left").join(
        forms.cashiers.select(F.col("employee_id").alias("cashier_id"), F.col("employee_name").alias("cashier_name")),
        "cashier_id", "left",
    ).select("transaction_id", "cashier_name", "cashier_id", "amount_spent")
    wide_amounts.write.mode("overwrite").parquet(f"{out}/transaction_amounts")
    cashier_sales.write.mode("overwrite").parquet(f"{out}/cashier_sales")
    saved = spark.read.parquet(f"{out}/cashier_sales")
    saved.groupBy("cashier_name").agg(money_sum("amount_spent").alias("total")).write.mode(
        "overwrite"
    ).parquet(f"{out}/sales_per_cashier")
    return saved


def transaction_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album rows of transactions with a cashier entry and an amount, the amount on each row."""
    t = _sources(spark, source_dir)
    forms = _forms(spark, source_dir)
    amounts = basket_amounts(t, basket_rentals(t))
    return (
        forms.transactions_3nf
        .join(forms.cashiers.withColumnRenamed("employee_id", "cashier_id"), "cashier_id")
        .join(forms.albums, "transaction_id")
        .join(amounts, "transaction_id")
        .select("transaction_id", "customer_name", "employee_name", "year", "album_name", "amount_spent")
    )


# ---- DuckDB SQL stating the same results over the source tables, used as tests ------

_BASKETS_CTE = """
rentals AS (
  SELECT r.rental_id, r.customer_id, r.staff_id, CAST(r.rental_date AS DATE) AS day, t.title
  FROM rental r LEFT JOIN (
    SELECT i.inventory_id, f.title FROM inventory i JOIN film f ON i.film_id = f.film_id) t
  ON r.inventory_id = t.inventory_id),
grouped AS (
  SELECT customer_id, day, min(rental_id) AS transaction_id, arg_min(staff_id, rental_id) AS staff_id,
         list(title ORDER BY rental_id) AS albums
  FROM rentals GROUP BY customer_id, day),
baskets AS (
  SELECT g.transaction_id, concat_ws(' ', c.first_name, c.last_name) AS customer_name,
         s.first_name AS cashier_name, CAST(year(g.day) AS INTEGER) AS year, g.albums
  FROM grouped g LEFT JOIN renter c ON g.customer_id = c.customer_id
  LEFT JOIN staff s ON g.staff_id = s.staff_id),
first AS (
  SELECT transaction_id, customer_name, cashier_name, year,
         CAST(generate_subscripts(albums, 1) - 1 AS INTEGER) AS position, unnest(albums) AS album_name
  FROM baskets),
albums AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction_id, position) AS BIGINT) AS album_id,
         transaction_id, album_name
  FROM first WHERE position IS NOT NULL),
parent2 AS (SELECT DISTINCT transaction_id, customer_name, cashier_name, year FROM first),
cashiers AS (
  SELECT CAST(row_number() OVER (ORDER BY min(transaction_id), cashier_name) AS BIGINT) AS employee_id,
         cashier_name AS employee_name
  FROM parent2 WHERE cashier_name IS NOT NULL GROUP BY cashier_name),
parent3 AS (
  SELECT p.transaction_id, p.customer_name, c.employee_id AS cashier_id, p.year
  FROM parent2 p LEFT JOIN cashiers c ON p.cashier_name = c.employee_name),
members AS (
  SELECT r.rental_id, g.transaction_id FROM rentals r JOIN grouped g
  ON r.customer_id = g.customer_id AND r.day = g.day),
amounts AS (
  SELECT m.transaction_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS amount_spent
  FROM payment p JOIN members m ON p.rental_id = m.rental_id GROUP BY m.transaction_id)
"""

NORMALIZE_1NF_SQL = f"WITH {_BASKETS_CTE} SELECT * FROM first"

NORMALIZE_2NF_SQL = f"WITH {_BASKETS_CTE} SELECT * FROM albums"

NORMALIZE_3NF_SQL = f"WITH {_BASKETS_CTE} SELECT * FROM parent3"

TRANSACTIONS_NORMALIZE_SQL = f"""
WITH {_BASKETS_CTE}
SELECT p.transaction_id, p.customer_name, p.cashier_id, c.employee_name AS cashier_name, p.year,
       a.album_id, a.album_name
FROM parent3 p JOIN albums a ON p.transaction_id = a.transaction_id
LEFT JOIN cashiers c ON p.cashier_id = c.employee_id
"""

LOSSLESS_REJOIN_SQL = f"""
WITH {_BASKETS_CTE},
rejoined AS (
  SELECT p.transaction_id, p.customer_name, c.employee_name AS cashier_name, p.year, a.album_name
  FROM parent3 p JOIN albums a ON p.transaction_id = a.transaction_id
  LEFT JOIN cashiers c ON p.cashier_id = c.employee_id),
x AS (SELECT transaction_id, customer_name, cashier_name, year, album_name, count(*) AS n FROM rejoined GROUP BY ALL),
y AS (SELECT transaction_id, customer_name, cashier_name, year, album_name, count(*) AS n FROM first GROUP BY ALL)
SELECT CASE WHEN coalesce(x.n, 0) > coalesce(y.n, 0) THEN 'rejoin' ELSE '1nf' END AS side,
       coalesce(x.transaction_id, y.transaction_id) AS transaction_id,
       coalesce(x.customer_name, y.customer_name) AS customer_name,
       coalesce(x.cashier_name, y.cashier_name) AS cashier_name,
       coalesce(x.year, y.year) AS year, coalesce(x.album_name, y.album_name) AS album_name,
       abs(coalesce(x.n, 0) - coalesce(y.n, 0)) AS n
FROM x FULL JOIN y ON x.transaction_id IS NOT DISTINCT FROM y.transaction_id
  AND x.customer_name IS NOT DISTINCT FROM y.customer_name
  AND x.cashier_name IS NOT DISTINCT FROM y.cashier_name
  AND x.year IS NOT DISTINCT FROM y.year AND x.album_name IS NOT DISTINCT FROM y.album_name
WHERE coalesce(x.n, 0) <> coalesce(y.n, 0)
"""

TRANSACTIONS_DENORMALIZE_SQL = f"""
WITH {_BASKETS_CTE}
SELECT p.transaction_id, c.employee_name AS cashier_name, p.cashier_id, a.amount_spent
FROM parent3 p LEFT JOIN amounts a ON p.transaction_id = a.transaction_id
LEFT JOIN cashiers c ON p.cashier_id = c.employee_id
"""

TRANSACTION_DETAILS_SQL = f"""
WITH {_BASKETS_CTE}
SELECT p.transaction_id, p.customer_name, c.employee_name, p.year, al.album_name, a.amount_spent
FROM parent3 p JOIN cashiers c ON p.cashier_id = c.employee_id
JOIN albums al ON p.transaction_id = al.transaction_id
JOIN amounts a ON p.transaction_id = a.transaction_id
"""
