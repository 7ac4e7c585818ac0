"""How listeners stay and upgrade: weekly retention and the way from an advert to a paid level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import epoch_ms_to_timestamp
from starforge.plans.songplays import logged_in, plays, user_id_number
from starforge.sources.catalog import read_table


def _of_users(events: DataFrame) -> DataFrame:
    """Events of logged-in users: user_id as a number, page, ts."""
    return logged_in(events).select(user_id_number("user_id").alias("user_id"), "page", "ts").where("user_id IS NOT NULL")


def retention(events: DataFrame) -> DataFrame:
    """Listeners per week of their first play and number of weeks since, with their share of the first week's.

    Plays are reduced to one row per listener and week before anything else, so a heavy listener weighs no more
    than others.
    """
    week = F.trunc(epoch_ms_to_timestamp(F.col("ts")), "week")
    active = _of_users(plays(events)).select("user_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        active.withColumn("first_week", first)
        .groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("listeners"))
    )
    at_start = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("listeners") / at_start)


def advert_funnel(events: DataFrame) -> DataFrame:
    """Per day of a first advert: the listeners who saw it, then opened the upgrade page, then upgraded.

    An upgrade page counts if it comes after the first advert, an upgrade if such a page lies before it. So a
    user's first advert and last page and upgrade decide, except that a page must lie between the two.
    """
    steps = _of_users(events).where(F.col("page").isin("Roll Advert", "Upgrade", "Submit Upgrade"))
    at = lambda page: F.when(F.col("page") == page, F.col("ts"))
    users = steps.groupBy("user_id").agg(
        F.min(at("Roll Advert")).alias("advert"), F.max(at("Upgrade")).alias("last_page"),
        F.max(at("Submit Upgrade")).alias("last_upgrade"),
    ).where("advert IS NOT NULL")
    reach = users.where("last_page > advert AND last_upgrade > advert").select("user_id", "advert", "last_upgrade")
    upgraded = (
        steps.where("page = 'Upgrade'").join(reach, "user_id").where("ts > advert AND ts < last_upgrade")
        .groupBy("user_id").agg(F.lit(1).alias("upgraded"))
    )
    return (
        users.join(upgraded, "user_id", "left")
        .groupBy(F.to_date(epoch_ms_to_timestamp(F.col("advert"))).alias("day"))
        .agg(
            F.count("*").alias("saw_advert"), F.count_if(F.col("last_page") > F.col("advert")).alias("opened_upgrade"),
            F.count("upgraded").alias("upgraded"),
        )
    )


def listener_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of the listeners in the play log."""
    return retention(read_table(spark, source_dir, "play_log"))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """From advert to upgrade, per day, for the users in the play log."""
    return advert_funnel(read_table(spark, source_dir, "play_log"))


# The same reports for DuckDB, used by the tests.
LISTENER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND TRY_CAST(user_id AS BIGINT) IS NOT NULL),
firsts AS (SELECT u, min(week) AS first_week FROM active GROUP BY u),
sizes AS (SELECT first_week, count(*) AS n FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners, count(*) / any_value(n) AS share
FROM active JOIN firsts USING (u) JOIN sizes USING (first_week) GROUP BY ALL
"""

UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT TRY_CAST(user_id AS BIGINT) AS u, page, ts FROM play_log WHERE TRY_CAST(user_id AS BIGINT) IS NOT NULL),
a AS (SELECT u, min(ts) AS t FROM e WHERE page = 'Roll Advert' GROUP BY u),
b AS (SELECT u, min(e.ts) AS t FROM e JOIN a USING (u) WHERE page = 'Upgrade' AND e.ts > a.t GROUP BY u),
c AS (SELECT u, min(e.ts) AS t FROM e JOIN b USING (u) WHERE page = 'Submit Upgrade' AND e.ts > b.t GROUP BY u)
SELECT CAST(make_timestamp(a.t * 1000) AS DATE) AS day, count(*) AS saw_advert, count(b.u) AS opened_upgrade, count(c.u) AS upgraded
FROM a LEFT JOIN b USING (u) LEFT JOIN c ON c.u = a.u GROUP BY 1
"""
