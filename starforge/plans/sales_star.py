"""The rental sales star: four dimensions and a payment fact built from the 3NF export.

Dimensions reuse natural ids as keys (customer, film and store ids; the yyyymmdd date key).
The fact has one row per payment whose rental and inventory rows exist, with a gapless
surrogate ``sales_key`` from 1. :func:`load_sales_star` validates the built star and writes
nothing when a check finds rows; the tables of a star are published together, the fact last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import __version__
from starforge.functions.calendar import calendar_parts, date_key, is_weekend
from starforge.operators import validate as V
from starforge.operators.keys import surrogate_keys
from starforge.session import ensure_checkpointing, stable_work_dir
from starforge.sources.catalog import RENTAL_TABLES, read_tables
from starforge.sources.published import PublishedTables

STAR_TABLES = ("dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales")

# Columns the star requires to be present (checked before the star is saved).
REQUIRED = {
    "dim_date": ["date_key"],
    "dim_customer": [
        "customer_key", "customer_id", "first_name", "last_name", "address", "district",
        "city", "country", "phone",
    ],
    "dim_movie": ["movie_key", "film_id", "title", "rating", "language"],
    "dim_store": [
        "store_key", "store_id", "address", "district", "city", "country",
        "manager_first_name", "manager_last_name",
    ],
    "fact_sales": ["sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"],
}
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_movie": "movie_key",
    "dim_store": "store_key",
}
FACT_REFERENCES = {
    "date_key": "dim_date",
    "customer_key": "dim_customer",
    "movie_key": "dim_movie",
    "store_key": "dim_store",
}


@dataclass(frozen=True)
class SalesStar:
    """The five tables of the sales star."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_movie: DataFrame
    dim_store: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def _as_of(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def build_dim_date(payment: DataFrame) -> DataFrame:
    """One row per calendar date that has a payment (not a dense calendar)."""
    days = payment.select(F.to_date("payment_date").alias("date")).distinct()
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("date"), *calendar_parts(d),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_customer(renter: DataFrame, address: DataFrame, city: DataFrame, as_of=None) -> DataFrame:
    """Renters with their address, city and country flattened in; key = customer id."""
    r = renter.select(
        "customer_id", "first_name", "last_name", "email", "address_id", "active", "create_date"
    )
    a = address.select("address_id", "address", "address2", "district", "city_id", "postal_code", "phone")
    c = city.select("city_id", "city", "country")
    load_date = _as_of(as_of)
    return (
        r.join(a, "address_id").join(c, "city_id")
        .select(
            F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name",
            "email", "address", "address2", "district", "city", "country", "postal_code", "phone",
            F.col("active").cast("smallint").alias("active"),
            F.col("create_date").cast("timestamp_ntz").alias("create_date"),
            load_date.alias("start_date"), load_date.alias("end_date"),
        )
    )


def build_dim_movie(film: DataFrame, language: DataFrame) -> DataFrame:
    """Films with their language name and optional original language name; key = film id.

    The language lookup plays two roles: required (inner join) for the language and optional
    (left join) for the original language, so films without an original language are kept.
    """
    lang = language.select(F.col("language_id").alias("_lang_id"), F.col("name").alias("language"))
    orig = language.select(
        F.col("language_id").alias("_orig_id"), F.col("name").alias("original_language")
    )
    f = film.select(
        "film_id", "title", "description", "release_year", "language_id", "original_language_id",
        "rental_duration", "length", "rating", "special_features",
    )
    return (
        f.join(lang, f["language_id"] == lang["_lang_id"], "inner")
        .join(orig, f["original_language_id"] == orig["_orig_id"], "left")
        .select(
            F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
            "language", "original_language",
            F.col("rental_duration").try_cast("smallint").alias("rental_duration"),
            F.col("length").try_cast("smallint").alias("length"),
            "rating",
            F.array_join("special_features", ",").alias("special_features"),
        )
    )


def build_dim_store(
    store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame, as_of=None
) -> DataFrame:
    """Stores with address, geography and the manager's name; key = store id."""
    s = store.select("store_id", "manager_staff_id", "address_id")
    m = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    a = address.select("address_id", "address", "address2", "district", "city_id", "postal_code")
    c = city.select("city_id", "city", "country")
    load_date = _as_of(as_of)
    return (
        s.join(m, "manager_staff_id").join(a, "address_id").join(c, "city_id")
        .select(
            F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district",
            "city", "country", "postal_code", "manager_first_name", "manager_last_name",
            load_date.alias("start_date"), load_date.alias("end_date"),
        )
    )


def sales_rows(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments whose rental and inventory rows exist, with the fact's keys (no sales_key yet).

    The payer (payment.customer_id) is the customer; film and store come from the inventory.
    """
    p = payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
    r = rental.select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    return p.join(r, "rental_id").join(i, "inventory_id").select(
        "payment_id",
        date_key(F.col("payment_date")).alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").alias("sales_amount"),
    )


def build_fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """The sales fact with a unique, gapless ``sales_key`` from 1."""
    rows = sales_rows(payment, rental, inventory)
    keyed = surrogate_keys(rows, "sales_key", start=1)
    return keyed.select(
        "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"
    )


def build_sales_star(tables: dict[str, DataFrame], as_of=None) -> SalesStar:
    """All five star tables from the 3NF source tables (lazy, except the fact's numbering)."""
    t = tables
    return SalesStar(
        dim_date=build_dim_date(t["payment"]),
        dim_customer=build_dim_customer(t["renter"], t["address"], t["city"], as_of),
        dim_movie=build_dim_movie(t["film"], t["film_language"]),
        dim_store=build_dim_store(t["store"], t["staff"], t["address"], t["city"], as_of),
        fact_sales=build_fact_sales(t["payment"], t["rental"], t["inventory"]),
    )


def star_constraint_report(star: SalesStar) -> DataFrame:
    """Duplicate dimension keys, missing required values and fact keys without a dimension row.

    One row per (table, column, finding) with ``n`` offending rows; empty when consistent.
    Each dimension is checked in one aggregation pass; fact keys are counted per value
    before they meet the dimension keys.
    """
    tables = star.tables()
    parts = [
        V.key_findings(name, tables[name], DIMENSION_KEYS.get(name), REQUIRED[name])
        for name in STAR_TABLES
    ]
    for fact_col, dim_name in FACT_REFERENCES.items():
        missing = V.orphan_count(star.fact_sales, tables[dim_name], fact_col, DIMENSION_KEYS[dim_name])
        parts.append(
            missing.where(F.col("n") > 0).select(
                F.lit("fact_sales").alias("table_name"), F.lit(fact_col).alias("column_name"),
                F.lit("orphan").alias("finding"), "n",
            )
        )
    return V.union_all(parts, V.FINDING_SCHEMA)


class ConstraintViolation(RuntimeError):
    """Raised when a star fails its checks; ``findings`` holds the collected report rows."""

    def __init__(self, findings):
        super().__init__(f"star failed {len(findings)} checks: {findings}")
        self.findings = findings


def load_sales_star(tables: dict[str, DataFrame], path: str, as_of=None, label: str = "") -> SalesStar:
    """Build, check and publish the star under ``path``; on any finding write nothing there and raise.

    Each table is built once: the checks and the published files are both made from its checkpoint. The
    report's findings are few (one row per table, column and kind), so collecting them for the error is
    bounded. Readers keep the star published before until this one is complete.
    """
    spark = tables["payment"].sparkSession
    ensure_checkpointing(spark)
    built = build_sales_star(tables, as_of).tables()  # numbering has already checkpointed the fact
    star = SalesStar(**{name: rows if name == "fact_sales" else rows.checkpoint() for name, rows in built.items()})
    found = star_constraint_report(star).collect()
    if found:
        raise ConstraintViolation([r.asDict() for r in found])
    return SalesStar(**PublishedTables(spark, path).publish(star.tables(), label))


def source_state(spark: SparkSession, source_dir: str, names=RENTAL_TABLES) -> str:
    """Changes whenever a file of the named tables does: paths, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [f"{source_dir.rstrip('/')}/{name}.parquet" for name in names]
    )
    return str(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def _star_folder(spark: SparkSession, source_dir: str) -> str:
    return stable_work_dir(spark, "sales_star", source_dir)


def _star_label(spark: SparkSession, source_dir: str) -> str:
    """What a star of ``source_dir`` is made from: this code and the present source files."""
    return f"{__version__} {source_state(spark, source_dir)}"


def saved_star(spark: SparkSession, source_dir: str) -> SalesStar:
    """The star last published for the present files of ``source_dir``, by :func:`sales_star_load` or on first use.

    Changed files get a star of their own, and the old one stays for queries that still read it. Findings of
    :func:`star_constraint_report` don't stop a query; only :func:`sales_star_load` refuses them.
    """
    published, label = PublishedTables(spark, _star_folder(spark, source_dir)), _star_label(spark, source_dir)
    tables = published.current(label)
    if tables is None:
        tables = published.publish(build_sales_star(_rental(spark, source_dir)).tables(), label)
    return SalesStar(**tables)


# ---- (spark, source_dir) entry points --------------------------------------------------


def _rental(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(
        spark, source_dir,
        ("payment", "rental", "inventory", "film", "film_language", "renter", "address", "city",
         "store", "staff"),
    )


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the payments in ``source_dir``."""
    return build_dim_date(_rental(spark, source_dir)["payment"])


def dim_customer(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customer dimension of ``source_dir``."""
    t = _rental(spark, source_dir)
    return build_dim_customer(t["renter"], t["address"], t["city"], as_of)


def dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie dimension of ``source_dir``."""
    t = _rental(spark, source_dir)
    return build_dim_movie(t["film"], t["film_language"])


def dim_store(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Store dimension of ``source_dir``."""
    t = _rental(spark, source_dir)
    return build_dim_store(t["store"], t["staff"], t["address"], t["city"], as_of)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact of ``source_dir`` (built, not saved)."""
    t = _rental(spark, source_dir)
    return build_fact_sales(t["payment"], t["rental"], t["inventory"])


def sales_star_load(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Build, check and publish the sales star of ``source_dir``, which the reports read from then on.

    Replaces any earlier star and returns the saved fact table.
    """
    label = _star_label(spark, source_dir)
    return load_sales_star(_rental(spark, source_dir), _star_folder(spark, source_dir), as_of, label).fact_sales


def numbered_payments(spark: SparkSession, source_dir: str, start: int = 1) -> DataFrame:
    """Payments numbered gaplessly from ``start`` in (payment_date, payment_id) order."""
    payment = read_tables(spark, source_dir, ("payment",))["payment"].select(
        "payment_id", "payment_date", "amount"
    )
    keyed = surrogate_keys(payment, "row_key", order=["payment_date", "payment_id"], start=start)
    return keyed.select("row_key", "payment_id", "payment_date", "amount")


def sales_star_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint findings of the star built from ``source_dir`` (empty when consistent)."""
    return star_constraint_report(build_sales_star(_rental(spark, source_dir)))


def payment_outcomes(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments and their amounts per month and outcome: in the star, or what keeps them out.

    Payments are added up per rental and month before the joins, so those without a rental id are a
    few rows by then.
    """
    paid = payment.groupBy(
        "rental_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    rentals = rental.select("rental_id", "inventory_id", F.lit(True).alias("rented"))
    stock = inventory.select("inventory_id", F.lit(True).alias("stocked"))
    outcome = (
        F.when(F.col("rental_id").isNull(), "no_rental_id")
        .when(F.col("rented").isNull(), "unknown_rental")
        .when(F.col("stocked").isNull(), "unknown_inventory")
        .otherwise("in_star")
    )
    found = paid.join(rentals, "rental_id", "left").join(stock, "inventory_id", "left")
    return found.groupBy("year", "month", outcome.alias("outcome")).agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def sales_star_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much paid money reaches the sales fact each month, and why the rest is missing."""
    t = read_tables(spark, source_dir, ("payment", "rental", "inventory"))
    return payment_outcomes(t["payment"], t["rental"], t["inventory"])


# ---- DuckDB SQL stating the same results over the source tables, used as tests ------

SALES_STAR_COVERAGE_SQL = """
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       CASE WHEN p.rental_id IS NULL THEN 'no_rental_id' WHEN r.rental_id IS NULL THEN 'unknown_rental'
            WHEN i.inventory_id IS NULL THEN 'unknown_inventory' ELSE 'in_star' END AS outcome,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY ALL
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
       CAST(weekofyear(d) AS SMALLINT) AS week, isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment)
"""

DIM_CUSTOMER_SQL = """
SELECT r.customer_id AS customer_key, r.customer_id, r.first_name, r.last_name, r.email,
       a.address, a.address2, a.district, c.city, c.country, a.postal_code, a.phone,
       CAST(r.active AS SMALLINT) AS active, CAST(r.create_date AS TIMESTAMP) AS create_date,
       current_date AS start_date, current_date AS end_date
FROM renter r JOIN address a ON r.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
"""

DIM_MOVIE_SQL = """
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
       l.name AS language, o.name AS original_language,
       TRY_CAST(f.rental_duration AS SMALLINT) AS rental_duration,
       TRY_CAST(f.length AS SMALLINT) AS length, f.rating,
       array_to_string(f.special_features, ',') AS special_features
FROM film f JOIN film_language l ON f.language_id = l.language_id
LEFT JOIN film_language o ON f.original_language_id = o.language_id
"""

DIM_STORE_SQL = """
SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, c.city, c.country,
       a.postal_code, m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       current_date AS start_date, current_date AS end_date
FROM store s JOIN staff m ON s.manager_staff_id = m.staff_id
JOIN address a ON s.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
"""

SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_date, payment_id) AS BIGINT) AS row_key,
       payment_id, payment_date, amount
FROM payment
"""
