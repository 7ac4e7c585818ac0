"""Reports and OLAP queries on the rental business.

Two families: reports straight from the 3NF tables (joins along foreign keys), and OLAP
queries on the saved sales star (fact joined only to the dimensions a query needs). Every
money sum is exact ``decimal(18,2)``; every top-k has a tie-break that makes it total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.olap import (
    MONEY,
    cube_sets,
    grouping_sets_sum,
    money_sum,
    rollup_sets,
    star_join,
    top_k,
)
from starforge.operators.validate import multiset_difference
from starforge.plans.sales_star import SalesStar, saved_star
from starforge.sources.catalog import read_table, read_tables

# ---- 3NF join paths ---------------------------------------------------------------------


def payment_films(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Payments with the film they paid for (payment -> rental -> inventory -> film)."""
    return (
        payment.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "title"), "film_id")
    )


def payment_cities(payment: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Payments with the payer's city (payment -> renter -> address -> city)."""
    r = renter.select("customer_id", "address_id")
    return (
        payment.join(r, "customer_id")
        .join(address.select("address_id", "city_id"), "address_id")
        .join(city.select("city_id", "city"), "city_id")
    )


def payment_details_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Payments with film title and payer city through all seven tables."""
    films = payment_films(t["payment"], t["rental"], t["inventory"], t["film"])
    return payment_cities(films, t["renter"], t["address"], t["city"])


def revenue_by_title_month_city_3nf(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue per (film title, payment month, payer city) from the 3NF tables."""
    rows = payment_details_rows(t)
    return (
        rows.groupBy("title", F.month("payment_date").alias("month"), "city")
        .agg(money_sum("amount").alias("revenue"))
        .orderBy(F.col("month").asc(), F.col("revenue").desc())
    )


def revenue_by_title_month_city_star(star: SalesStar) -> DataFrame:
    """The same revenue answered from the star in three joins."""
    joined = star_join(
        star.fact_sales.select("movie_key", "date_key", "customer_key", "sales_amount"),
        [
            (star.dim_movie.select("movie_key", "title"), "movie_key", "movie_key"),
            (star.dim_date.select("date_key", F.col("month").cast("int").alias("month")), "date_key", "date_key"),
            (star.dim_customer.select("customer_key", "city"), "customer_key", "customer_key"),
        ],
    )
    return (
        joined.groupBy("title", "month", "city")
        .agg(money_sum("sales_amount").alias("revenue"))
        .orderBy(F.col("month").asc(), F.col("revenue").desc())
    )


# ---- star attribute views ---------------------------------------------------------------


def sales_by_day_rating_customer(star: SalesStar, customer_attr: str) -> DataFrame:
    """Fact rows with day of month, movie rating and one customer attribute (named as is)."""
    return star_join(
        star.fact_sales.select("date_key", "movie_key", "customer_key", "sales_amount"),
        [
            (star.dim_date.select("date_key", "day"), "date_key", "date_key"),
            (star.dim_movie.select("movie_key", "rating"), "movie_key", "movie_key"),
            (star.dim_customer.select("customer_key", customer_attr), "customer_key", "customer_key"),
        ],
    )


def sales_by_month_store_country(star: SalesStar) -> DataFrame:
    """Fact rows with month and the store's country."""
    return star_join(
        star.fact_sales.select("date_key", "store_key", "sales_amount"),
        [
            (star.dim_date.select("date_key", "month"), "date_key", "date_key"),
            (star.dim_store.select("store_key", "country"), "store_key", "store_key"),
        ],
    )


def rollup_day_rating_country(star: SalesStar, k: int = 5) -> DataFrame:
    dims = ["day", "rating", "country"]
    cube = grouping_sets_sum(sales_by_day_rating_customer(star, "country"), dims, rollup_sets(dims), "sales_amount")
    order = [F.col("revenue").desc()] + [F.col("grouping_id").asc()] + [F.col(c).asc_nulls_last() for c in dims]
    return top_k(cube.select(*dims, "grouping_id", "revenue"), order, k)


def drill_down_day_rating_district(star: SalesStar) -> DataFrame:
    dims = ["day", "rating", "district"]
    cube = grouping_sets_sum(sales_by_day_rating_customer(star, "district"), dims, cube_sets(dims), "sales_amount")
    return cube.select(*dims, "grouping_id", "revenue").orderBy(
        F.col("revenue").desc(), F.col("grouping_id").asc(), *[F.col(c).asc_nulls_last() for c in dims]
    )


def month_country_sets(star: SalesStar, sets: Sequence[Sequence[str]]) -> DataFrame:
    dims = ["month", "country"]
    out = grouping_sets_sum(sales_by_month_store_country(star), dims, sets, "sales_amount")
    return out.select(*dims, "grouping_id", "revenue").orderBy(
        F.col("month").asc_nulls_last(), F.col("country").asc_nulls_last(), F.col("revenue").asc_nulls_last()
    )


def slice_dice(
    star: SalesStar, ratings: Sequence[str], days: Sequence[int] | None, cities: DataFrame | None, k: int = 5
) -> DataFrame:
    """Revenue by day, rating and customer city of the rows in all given lists; ``cities`` has a column ``city``."""
    rows = sales_by_day_rating_customer(star, "city").where(F.col("rating").isin(list(ratings)))
    if days is not None:
        rows = rows.where(F.col("day").isin(list(days)))
    if cities is not None:
        rows = rows.join(cities.select("city"), "city", "left_semi")
    grouped = rows.groupBy("day", "rating", "city").agg(money_sum("sales_amount").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("day").asc(), F.col("rating").asc(), F.col("city").asc()]
    return top_k(grouped, order, k)


# ---- (spark, source_dir) entry points: 3NF reports --------------------------------------


def _t(spark, source_dir, *names) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names)


def payment_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last payment time, late payments included."""
    p = read_table(spark, source_dir, "payment")
    return p.agg(F.min("payment_date").alias("start"), F.max("payment_date").alias("end"))


def top_districts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most addresses (ties by district)."""
    a = read_table(spark, source_dir, "address")
    counts = a.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("district").asc()], k)


def payment_titles(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Preview: any ``n`` payments with the title of the film paid for."""
    t = _t(spark, source_dir, "payment", "rental", "inventory", "film")
    rows = payment_films(t["payment"], t["rental"], t["inventory"], t["film"])
    return rows.select("title", "amount", "payment_date", "customer_id").limit(n)


def top_films(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` film titles with the highest revenue; films of equal title merge."""
    t = _t(spark, source_dir, "payment", "rental", "inventory", "film")
    rows = payment_films(t["payment"], t["rental"], t["inventory"], t["film"])
    revenue = rows.groupBy("title").agg(money_sum("amount").alias("revenue"))
    return top_k(revenue, [F.col("revenue").desc(), F.col("title").asc()], k)


def earliest_payment_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """City of the payers of the ``k`` earliest payments (the sort column is not returned)."""
    t = _t(spark, source_dir, "payment", "renter", "address", "city")
    rows = payment_cities(t["payment"], t["renter"], t["address"], t["city"])
    first = top_k(rows, [F.col("payment_date").asc(), F.col("payment_id").asc()], k)
    return first.select("customer_id", "rental_id", "amount", "city")


def top_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` payer cities with the highest revenue; equal names in any country merge."""
    t = _t(spark, source_dir, "payment", "renter", "address", "city")
    rows = payment_cities(t["payment"], t["renter"], t["address"], t["city"])
    revenue = rows.groupBy("city").agg(money_sum("amount").alias("revenue"))
    return top_k(revenue, [F.col("revenue").desc(), F.col("city").asc()], k)


def top_months(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Revenue per month number (years merged), the ``k`` highest."""
    p = read_table(spark, source_dir, "payment")
    revenue = p.groupBy(F.month("payment_date").alias("month")).agg(money_sum("amount").alias("revenue"))
    return top_k(revenue.select("revenue", "month"), [F.col("revenue").desc(), F.col("month").asc()], k)


def payment_details(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Title, amount, payer, city, date and month of the ``k`` earliest payments."""
    t = _t(spark, source_dir, "payment", "rental", "inventory", "film", "renter", "address", "city")
    rows = payment_details_rows(t)
    first = top_k(rows, [F.col("payment_date").asc(), F.col("payment_id").asc()], k)
    return first.select(
        "title", "amount", "customer_id", "city", "payment_date", F.month("payment_date").alias("month")
    )


def revenue_3nf(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Revenue by film title, month and payer city from the 3NF tables, by month and falling revenue.

    With ``k`` only the first rows are found, ties by title and city; by default all of them.
    """
    t = _t(spark, source_dir, "payment", "rental", "inventory", "film", "renter", "address", "city")
    revenue = revenue_by_title_month_city_3nf(t)
    if k is None:
        return revenue
    return top_k(revenue, [F.col("month").asc(), F.col("revenue").desc(), F.col("title").asc(), F.col("city").asc()], k)


def staff_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per staff member who took payments (names null when the staff row is missing).

    Payments are summed per staff id first (map-side partial aggregation), so the join to the
    staff table sees one row per staff member.
    """
    t = _t(spark, source_dir, "payment", "staff")
    totals = t["payment"].groupBy("staff_id").agg(money_sum("amount").alias("total"))
    names = t["staff"].select("staff_id", "first_name", "last_name")
    return totals.join(names, "staff_id", "left").select("staff_id", "first_name", "last_name", "total")


def customer_spend(spark: SparkSession, source_dir: str, customer_id: int = 2) -> DataFrame:
    """Total spent by one customer; no row when the customer has no payments."""
    p = read_table(spark, source_dir, "payment")
    return (
        p.where(F.col("customer_id") == F.lit(customer_id))
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("spent"))
    )


def high_spender_rows(t: dict[str, DataFrame], minimum: float) -> DataFrame:
    """Customer-store spends over ``minimum``, paired with every item the customer rented.

    Spends are per (payer, store of the rented copy). Items are the distinct films of the
    customer's rentals and join on the customer alone, as the reporting model defines.
    """
    pay = t["payment"].join(t["rental"].select("rental_id", "inventory_id"), "rental_id").join(
        t["inventory"].select("inventory_id", "store_id"), "inventory_id"
    )
    spends = (
        pay.groupBy("customer_id", "store_id")
        .agg(money_sum("amount").alias("spent"))
        .where(F.col("spent") > F.lit(minimum).cast(MONEY))
    )
    customers = t["renter"].select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
        (F.col("active") == 1).alias("rewards"),
    )
    states = (
        t["store"].select("store_id", "address_id")
        .join(t["address"].select("address_id", "city_id"), "address_id")
        .join(t["city"].select("city_id", F.col("country").alias("state")), "city_id")
        .select("store_id", "state")
    )
    items = (
        t["rental"].select("customer_id", "inventory_id")
        .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(t["film"].select("film_id", F.col("title").alias("item_name")), "film_id")
        .select("customer_id", "film_id", "item_name")
        .distinct()
    )
    return (
        spends.join(customers, "customer_id").join(states, "store_id").join(items, "customer_id")
        .select("name", "store_id", "state", "item_name", "rewards")
    )


def high_spenders(spark: SparkSession, source_dir: str, minimum: float = 30) -> DataFrame:
    """Customer-store spends above ``minimum`` with name, store state, items and rewards flag."""
    t = _t(spark, source_dir, "payment", "rental", "inventory", "film", "renter", "store", "address", "city")
    return high_spender_rows(t, minimum)


# ---- (spark, source_dir) entry points: star and OLAP ------------------------------------


def revenue_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by title, month and city from the saved star."""
    return revenue_by_title_month_city_star(saved_star(spark, source_dir))


def star_3nf_revenue_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose copy count differs between the 3NF and star answers (empty when they agree)."""
    cols = ["title", "month", "city", "revenue"]
    a = revenue_3nf(spark, source_dir).select(*cols)
    b = revenue_star(spark, source_dir).select(*cols)
    return multiset_difference(a, b, "3nf", "star", cols)


def grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue of the sales fact; one null row on an empty fact."""
    star = saved_star(spark, source_dir)
    return star.fact_sales.agg(money_sum("sales_amount").alias("revenue"))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month number through the date dimension."""
    star = saved_star(spark, source_dir)
    rows = star_join(
        star.fact_sales.select("date_key", "sales_amount"),
        [(star.dim_date.select("date_key", "month"), "date_key", "date_key")],
    )
    return rows.groupBy("month").agg(money_sum("sales_amount").alias("revenue"))


def revenue_by_store_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store country."""
    rows = sales_by_month_store_country(saved_star(spark, source_dir))
    return rows.groupBy("country").agg(money_sum("sales_amount").alias("revenue"))


def star_join_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` fact rows with movie title, customer city and date attached."""
    star = saved_star(spark, source_dir)
    rows = star_join(
        star.fact_sales.select("movie_key", "customer_key", "date_key", "sales_amount"),
        [
            (star.dim_movie.select("movie_key", "title"), "movie_key", "movie_key"),
            (star.dim_customer.select("customer_key", "city"), "customer_key", "customer_key"),
            (star.dim_date.select("date_key", "date"), "date_key", "date_key"),
        ],
    )
    return rows.select("title", "city", "date", "sales_amount").limit(n)


def olap_rollup(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Revenue rolled up over day, rating and customer country; the top ``k`` rows."""
    return rollup_day_rating_country(saved_star(spark, source_dir), k)


def olap_drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full cube over day, rating and customer district, by revenue descending."""
    return drill_down_day_rating_district(saved_star(spark, source_dir))


def olap_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month and store country with all subtotals."""
    return month_country_sets(saved_star(spark, source_dir), cube_sets(["month", "country"]))


def olap_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue for the groupings (), (month), (country), (month, country) in one pass."""
    sets = [[], ["month"], ["country"], ["month", "country"]]
    return month_country_sets(saved_star(spark, source_dir), sets)


def cube_grouping_sets_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose copy count differs between the cube and the explicit grouping sets."""
    cols = ["month", "country", "grouping_id", "revenue"]
    return multiset_difference(
        olap_cube(spark, source_dir).select(*cols),
        olap_grouping_sets(spark, source_dir).select(*cols),
        "cube", "sets", cols,
    )


def olap_slice(spark: SparkSession, source_dir: str, rating: str = "PG-13", k: int = 5) -> DataFrame:
    """Revenue by day, rating and customer city for one rating; the top ``k`` groups."""
    return slice_dice(saved_star(spark, source_dir), [rating], None, None, k)


def olap_dice(
    spark: SparkSession,
    source_dir: str,
    ratings: Sequence[str] = ("PG", "PG-13"),
    days: Sequence[int] = (1, 15, 30),
    cities: Sequence[str] | None = None,
    k: int = 5,
) -> DataFrame:
    """Revenue by day, rating and city within lists of ratings, days and cities; top ``k``.

    By default the cities are the two with the highest revenue.
    """
    if cities is None:
        chosen = top_cities(spark, source_dir, 2)
    else:
        chosen = spark.createDataFrame([(c,) for c in cities], "city string")
    return slice_dice(saved_star(spark, source_dir), ratings, days, chosen, k)


# ---- DuckDB SQL stating the same results over the source tables, used as tests ------

_FACT_CTE = """
fact AS (
  SELECT p.payment_id, CAST(p.payment_date AS DATE) AS d, p.customer_id AS customer_key,
         i.film_id AS movie_key, i.store_id AS store_key, p.amount AS sales_amount
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id),
dmovie AS (
  SELECT f.film_id AS movie_key, f.title, f.rating
  FROM film f JOIN film_language l ON f.language_id = l.language_id),
dcustomer AS (
  SELECT r.customer_id AS customer_key, a.district, c.city, c.country
  FROM renter r JOIN address a ON r.address_id = a.address_id JOIN city c ON a.city_id = c.city_id),
dstore AS (
  SELECT s.store_id AS store_key, c.country
  FROM store s JOIN staff m ON s.manager_staff_id = m.staff_id
  JOIN address a ON s.address_id = a.address_id JOIN city c ON a.city_id = c.city_id)
"""

_PAYMENT_DETAIL_JOIN = """
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN renter cu ON p.customer_id = cu.customer_id
JOIN address a ON cu.address_id = a.address_id
JOIN city c ON a.city_id = c.city_id
"""

PAYMENT_TIME_RANGE_SQL = "SELECT min(payment_date) AS start, max(payment_date) AS \"end\" FROM payment"

TOP_DISTRICTS_SQL = """
SELECT district, count(*) AS n FROM address GROUP BY district ORDER BY n DESC, district LIMIT 10
"""

TOP_FILMS_SQL = """
SELECT f.title, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, f.title LIMIT 10
"""

PAYMENT_CITIES_SQL = """
SELECT customer_id, rental_id, amount, city FROM (
  SELECT p.customer_id, p.rental_id, p.amount, c.city, p.payment_date, p.payment_id
  FROM payment p JOIN renter cu ON p.customer_id = cu.customer_id
  JOIN address a ON cu.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
  ORDER BY p.payment_date, p.payment_id LIMIT 10)
"""

TOP_CITIES_SQL = """
SELECT c.city, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN renter cu ON p.customer_id = cu.customer_id
JOIN address a ON cu.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
GROUP BY c.city ORDER BY revenue DESC, c.city LIMIT 10
"""

TOP_MONTHS_SQL = """
SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(month(payment_date) AS INTEGER) AS month
FROM payment GROUP BY 2 ORDER BY revenue DESC, month LIMIT 10
"""

PAYMENT_DETAILS_SQL = f"""
SELECT f.title, p.amount, p.customer_id, c.city, p.payment_date,
       CAST(month(p.payment_date) AS INTEGER) AS month
{_PAYMENT_DETAIL_JOIN}
ORDER BY p.payment_date, p.payment_id LIMIT 10
"""

REVENUE_3NF_SQL = f"""
SELECT f.title, CAST(month(p.payment_date) AS INTEGER) AS month, c.city,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
{_PAYMENT_DETAIL_JOIN}
GROUP BY f.title, month(p.payment_date), c.city
ORDER BY month, revenue DESC
"""

STAFF_SALES_TOTALS_SQL = """
SELECT t.staff_id, s.first_name, s.last_name, t.total
FROM (SELECT staff_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM payment GROUP BY staff_id) t
LEFT JOIN staff s ON t.staff_id = s.staff_id
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS spent
FROM payment WHERE customer_id = 2 GROUP BY customer_id
"""

HIGH_SPENDERS_SQL = """
WITH spends AS (
  SELECT p.customer_id, i.store_id, sum(p.amount) AS spent
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY p.customer_id, i.store_id HAVING sum(p.amount) > 30),
items AS (
  SELECT DISTINCT r.customer_id, i.film_id, f.title AS item_name
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id),
states AS (
  SELECT s.store_id, c.country AS state
  FROM store s JOIN address a ON s.address_id = a.address_id JOIN city c ON a.city_id = c.city_id)
SELECT concat_ws(' ', cu.first_name, cu.last_name) AS name, sp.store_id, st.state, it.item_name,
       cu.active = 1 AS rewards
FROM spends sp JOIN renter cu ON sp.customer_id = cu.customer_id
JOIN states st ON sp.store_id = st.store_id JOIN items it ON sp.customer_id = it.customer_id
"""

REVENUE_STAR_SQL = f"""
WITH {_FACT_CTE}
SELECT m.title, CAST(month(f.d) AS INTEGER) AS month, c.city,
       CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN dmovie m ON f.movie_key = m.movie_key JOIN dcustomer c ON f.customer_key = c.customer_key
GROUP BY ALL ORDER BY month, revenue DESC
"""

GRAND_TOTAL_SQL = f"""
WITH {_FACT_CTE}
SELECT CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM fact
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {_FACT_CTE}
SELECT CAST(month(d) AS SMALLINT) AS month, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact GROUP BY 1
"""

REVENUE_BY_STORE_COUNTRY_SQL = f"""
WITH {_FACT_CTE}
SELECT s.country, CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN dstore s ON f.store_key = s.store_key GROUP BY s.country
"""

_DAY_RATING = """
SELECT CAST(day(f.d) AS SMALLINT) AS day, m.rating, c.{attr}, f.sales_amount
FROM fact f JOIN dmovie m ON f.movie_key = m.movie_key JOIN dcustomer c ON f.customer_key = c.customer_key
"""

OLAP_ROLLUP_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_DAY_RATING.format(attr="country")})
SELECT day, rating, country, CAST(grouping(day, rating, country) AS INTEGER) AS grouping_id,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows GROUP BY ROLLUP (day, rating, country)
ORDER BY revenue DESC, grouping_id, day NULLS LAST, rating NULLS LAST, country NULLS LAST LIMIT 5
"""

OLAP_DRILL_DOWN_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_DAY_RATING.format(attr="district")})
SELECT day, rating, district, CAST(grouping(day, rating, district) AS INTEGER) AS grouping_id,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows GROUP BY CUBE (day, rating, district) ORDER BY revenue DESC
"""

_MONTH_COUNTRY = """
SELECT CAST(month(f.d) AS SMALLINT) AS month, s.country, f.sales_amount
FROM fact f JOIN dstore s ON f.store_key = s.store_key
"""

OLAP_CUBE_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_MONTH_COUNTRY})
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows GROUP BY CUBE (month, country)
ORDER BY month NULLS LAST, country NULLS LAST, revenue NULLS LAST
"""

OLAP_GROUPING_SETS_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_MONTH_COUNTRY})
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows GROUP BY GROUPING SETS ((), (month), (country), (month, country))
ORDER BY month NULLS LAST, country NULLS LAST, revenue NULLS LAST
"""

OLAP_SLICE_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_DAY_RATING.format(attr="city")})
SELECT day, rating, city, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows WHERE rating = 'PG-13' GROUP BY day, rating, city
ORDER BY revenue DESC, day, rating, city LIMIT 5
"""

OLAP_DICE_SQL = f"""
WITH {_FACT_CTE}, rows AS ({_DAY_RATING.format(attr="city")})
SELECT day, rating, city, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM rows WHERE rating IN ('PG', 'PG-13') AND day IN (1, 15, 30)
AND city IN (SELECT city FROM ({TOP_CITIES_SQL}) LIMIT 2) GROUP BY day, rating, city
ORDER BY revenue DESC, day, rating, city LIMIT 5
"""


def _multiset_difference_sql(left_sql: str, right_sql: str, left: str, right: str, cols: list[str]) -> str:
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in cols)
    values = ", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in cols)
    group = ", ".join(cols)
    return f"""
WITH l AS ({left_sql}), r AS ({right_sql}),
a AS (SELECT {group}, count(*) AS n FROM l GROUP BY ALL),
b AS (SELECT {group}, count(*) AS n FROM r GROUP BY ALL)
SELECT CASE WHEN coalesce(a.n, 0) > coalesce(b.n, 0) THEN '{left}' ELSE '{right}' END AS side,
       {values}, abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS n
FROM a FULL JOIN b ON {on}
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""


STAR_3NF_REVENUE_RECONCILE_SQL = _multiset_difference_sql(
    REVENUE_3NF_SQL, REVENUE_STAR_SQL, "3nf", "star", ["title", "month", "city", "revenue"]
)
CUBE_GROUPING_SETS_RECONCILE_SQL = _multiset_difference_sql(
    OLAP_CUBE_SQL, OLAP_GROUPING_SETS_SQL, "cube", "sets", ["month", "country", "grouping_id", "revenue"]
)
