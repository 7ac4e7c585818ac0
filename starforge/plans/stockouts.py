"""Which films a store ran out of: times when all its copies were rented."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.levels import open_levels
from starforge.sources.catalog import read_table


def rented_spans(rentals: DataFrame) -> DataFrame:
    """When each copy was out: (inventory_id, start, end), up to the last rental of all.

    A copy that was never returned is out until it is rented again. Spans of a copy may overlap.
    """
    last = rentals.agg(F.max("rental_date")).first()[0]
    starts = rentals.groupBy("inventory_id", "rental_date").agg(
        F.max("return_date").alias("returned"), F.count_if(F.col("return_date").isNull()).alias("unreturned")
    )
    again = F.lead("rental_date").over(Window.partitionBy("inventory_id").orderBy("rental_date"))
    period_end = F.lit(last).cast(rentals.schema["rental_date"].dataType)
    until = F.greatest("returned", F.when(F.col("unreturned") > 0, F.coalesce(again, period_end)))
    return starts.select("inventory_id", F.col("rental_date").alias("start"), F.least(until, period_end).alias("end"))


def _seconds(span: Column) -> Column:
    """Length of a day-time interval; independent of the session's time zone."""
    part = lambda unit: F.extract(F.lit(unit), span)
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("decimal(20,6)")


def stockouts(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and film with a stockout: copies, number of stockouts, their seconds in all and of the longest."""
    copies = inventory.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    out = open_levels(rented_spans(rentals), "inventory_id").drop("level")  # overlapping rentals of a copy count once
    of_film = out.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    empty = open_levels(of_film, "store_id", "film_id").join(copies, ["store_id", "film_id"]).where("level = copies")
    return empty.withColumn("length", _seconds(F.col("end") - F.col("start"))).groupBy("store_id", "film_id", "copies").agg(
        F.count("*").alias("stockouts"), F.sum("length").cast("double").alias("seconds"),
        F.max("length").cast("double").alias("longest_seconds"),
    )


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films of which a store had every copy rented out, from the rental tables."""
    return stockouts(read_table(spark, source_dir, "rental"), read_table(spark, source_dir, "inventory"))


# The same for DuckDB, used by the tests: every time step of a film is compared with all of its rentals.
FILM_STOCKOUTS_SQL = """
WITH bounds AS (SELECT max(rental_date) AS last FROM rental),
nexts AS (SELECT r.rental_id, min(n.rental_date) AS again FROM rental r
  JOIN rental n ON n.inventory_id = r.inventory_id AND n.rental_date > r.rental_date GROUP BY 1),
spans AS (SELECT i.*, r.rental_date AS a, least(coalesce(r.return_date, again, last), last) AS b
  FROM rental r JOIN inventory i USING (inventory_id) LEFT JOIN nexts USING (rental_id) CROSS JOIN bounds),
times AS (SELECT DISTINCT store_id, film_id, unnest([a, b]) AS t FROM spans WHERE b > a),
steps AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM times),
busy AS (SELECT store_id, film_id, t, u, count(DISTINCT inventory_id) AS out
  FROM steps JOIN spans USING (store_id, film_id) WHERE a <= t AND b >= u GROUP BY ALL),
copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
empty AS (SELECT *, t IS DISTINCT FROM lag(u) OVER (PARTITION BY store_id, film_id ORDER BY t) AS fresh
  FROM busy JOIN copies USING (store_id, film_id) WHERE out = copies),
runs AS (SELECT *, count_if(fresh) OVER (PARTITION BY store_id, film_id ORDER BY t) AS run FROM empty),
whole AS (SELECT store_id, film_id, copies, run, (epoch_us(max(u)) - epoch_us(min(t))) / 1e6 AS s FROM runs GROUP BY ALL)
SELECT store_id, film_id, copies, count(*) AS stockouts, sum(s) AS seconds, max(s) AS longest_seconds FROM whole GROUP BY ALL
"""
