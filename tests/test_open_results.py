"""Results whose ids or row choice are open: compared without the id, or as a subset."""

from __future__ import annotations

from starforge.plans import rental_reports, sales_star
from tests.compare import duck, rows_of, sort_key

FACT_SQL = """
SELECT CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INTEGER),
       p.customer_id, i.film_id, i.store_id, p.amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
"""


def test_fact_sales_rows_and_gapless_keys(spark, sf001):
    fact = sales_star.fact_sales(spark, sf001)
    got = rows_of(fact.drop("sales_key").collect())
    assert sorted(got, key=sort_key) == sorted(rows_of(duck(sf001).sql(FACT_SQL).fetchall()), key=sort_key)
    keys = sorted(r.sales_key for r in fact.select("sales_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_sales_star_load_saves_the_same_fact(spark, sf001):
    fact = sales_star.sales_star_load(spark, sf001)
    got = rows_of(fact.drop("sales_key").collect())
    assert sorted(got, key=sort_key) == sorted(rows_of(duck(sf001).sql(FACT_SQL).fetchall()), key=sort_key)


def test_previews_are_rows_of_the_full_join(spark, sf001):
    con = duck(sf001)
    full = set(rows_of(con.sql(
        "SELECT f.title, p.amount, p.payment_date, p.customer_id FROM payment p "
        "JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id "
        "JOIN film f ON i.film_id = f.film_id"
    ).fetchall()))
    preview = rows_of(rental_reports.payment_titles(spark, sf001).collect())
    assert len(preview) == 5 and set(preview) <= full
    star_full = set(rows_of(con.sql(
        "SELECT f.title, ci.city, CAST(p.payment_date AS DATE), p.amount FROM payment p "
        "JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id "
        "JOIN film f ON i.film_id = f.film_id JOIN film_language l ON f.language_id = l.language_id "
        "JOIN renter c ON p.customer_id = c.customer_id JOIN address a ON c.address_id = a.address_id "
        "JOIN city ci ON a.city_id = ci.city_id"
    ).fetchall()))
    star_preview = rows_of(rental_reports.star_join_preview(spark, sf001).collect())
    assert len(star_preview) == 5 and set(star_preview) <= star_full
