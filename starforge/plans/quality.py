"""Data-quality jobs over the source tables: constraint checks, counts and schema profiles.

The load into the warehouse declares narrower types and text widths than the raw sources
carry, plus keys and references. These jobs find, before loading, the rows such
constraints would reject; each returns an empty result when the data is clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import validate as V
from starforge.plans.songplays import build_users
from starforge.sources.catalog import ALL_TABLES, read_table, read_tables
from starforge.sources.files import LOG_WIDTHS



def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required values of the users rows about to be loaded."""
    users = build_users(read_table(spark, source_dir, "play_log"))
    return V.count_nulls(users, ["user_id", "first_name", "last_name", "gender", "level"])


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """(session_id, item_in_session) values of the log held by two or more rows."""
    log = read_table(spark, source_dir, "play_log")
    return V.duplicate_keys(log.select("session_id", "item_in_session"), ["session_id", "item_in_session"])


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments naming no rental, and films naming no original language (nulls allowed)."""
    t = read_tables(spark, source_dir, ("payment", "rental", "film", "film_language"))
    pay = V.orphans(t["payment"], t["rental"], "rental_id", "rental_id").select(
        F.lit("payment.rental_id").alias("check_name"),
        F.col("payment_id").alias("row_id"),
        F.col("rental_id").cast("long").alias("missing_value"),
    )
    film = V.orphans(t["film"], t["film_language"], "original_language_id", "language_id").select(
        F.lit("film.original_language_id").alias("check_name"),
        F.col("film_id").alias("row_id"),
        F.col("original_language_id").cast("long").alias("missing_value"),
    )
    return pay.unionByName(film)


def check_string_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log text values longer than their declared width, per column."""
    log = read_table(spark, source_dir, "play_log")
    return V.count_too_long(log, LOG_WIDTHS)


def check_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that overflow the narrower declared type of their target column."""
    t = read_tables(spark, source_dir, ("play_log", "payment", "film"))
    targets = [
        ("play_log", {"status": "smallint", "item_in_session": "smallint", "session_id": "int"}),
        ("payment", {"amount": "decimal(5,2)"}),
        ("film", {"length": "smallint"}),
    ]
    parts = []
    for table, cols in targets:
        counts = V.count_out_of_range(t[table], cols)
        parts.append(
            counts.select(F.concat(F.lit(table + "."), F.col("column_name")).alias("column_name"), "n")
        )
    return V.union_all(parts, V.COUNT_SCHEMA)


def table_row_counts(spark: SparkSession, source_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Rows of each listed table (repeats counted), as one result."""
    parts = [
        read_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name in tables
    ]
    return V.union_all(parts, "table_name string, n bigint")


def schema_conformance(spark: SparkSession, source_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Per table and column: stored type and nullability beside nulls and widths found."""
    parts = [V.schema_profile(name, read_table(spark, source_dir, name)) for name in tables]
    return V.union_all(
        parts,
        "table_name string, column_name string, data_type string, nullable boolean, "
        "null_count bigint, max_length int",
    )


# ---- DuckDB SQL stating the same results over the source tables, used as tests ------

CHECK_UNIQUE_KEY_SQL = """
SELECT session_id, item_in_session, count(*) AS n FROM play_log
GROUP BY session_id, item_in_session HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'payment.rental_id' AS check_name, p.payment_id AS row_id, p.rental_id AS missing_value
FROM payment p WHERE p.rental_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL
SELECT 'film.original_language_id', f.film_id, CAST(f.original_language_id AS BIGINT)
FROM film f WHERE f.original_language_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM film_language l WHERE l.language_id = f.original_language_id)
"""

CHECK_STRING_LENGTH_SQL = """
SELECT column_name, n FROM (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE length(first_name) > 25) AS first_name,
      count(*) FILTER (WHERE length(last_name) > 25) AS last_name,
      count(*) FILTER (WHERE length(gender) > 1) AS gender,
      count(*) FILTER (WHERE length(level) > 4) AS level,
      count(*) FILTER (WHERE length(auth) > 10) AS auth,
      count(*) FILTER (WHERE length(method) > 4) AS method
    FROM play_log)
  ON COLUMNS(*) INTO NAME column_name VALUE n)
WHERE n > 0
"""

CHECK_NUMERIC_RANGE_SQL = """
SELECT column_name, n FROM (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE status IS NOT NULL AND TRY_CAST(status AS SMALLINT) IS NULL) AS "play_log.status",
      count(*) FILTER (WHERE item_in_session IS NOT NULL AND TRY_CAST(item_in_session AS SMALLINT) IS NULL) AS "play_log.item_in_session",
      count(*) FILTER (WHERE session_id IS NOT NULL AND TRY_CAST(session_id AS INTEGER) IS NULL) AS "play_log.session_id"
    FROM play_log)
  ON COLUMNS(*) INTO NAME column_name VALUE n)
WHERE n > 0
UNION ALL
SELECT 'payment.amount', count(*) FROM payment
WHERE amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(5,2)) IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'film.length', count(*) FROM film
WHERE length IS NOT NULL AND TRY_CAST(length AS SMALLINT) IS NULL HAVING count(*) > 0
"""

CHECK_NOT_NULL_SQL = """
SELECT column_name, n FROM (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE user_id IS NULL) AS user_id,
      count(*) FILTER (WHERE first_name IS NULL) AS first_name,
      count(*) FILTER (WHERE last_name IS NULL) AS last_name,
      count(*) FILTER (WHERE gender IS NULL) AS gender,
      count(*) FILTER (WHERE level IS NULL) AS level
    FROM (SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level
          FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> ''))
  ON COLUMNS(*) INTO NAME column_name VALUE n)
WHERE n > 0
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in ALL_TABLES
)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log events that arrived in a later day's file than the day they happened, per day pair.

    The event day is the calendar day of the event time; the file day is the date in the
    file's path. One row per (file_day, event_day) with event_day before file_day.
    """
    from starforge.functions.calendar import epoch_ms_to_timestamp

    log = read_table(spark, source_dir, "play_log")
    days = log.select(
        F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_day"),
        F.to_date(epoch_ms_to_timestamp(F.col("ts"))).alias("event_day"),
    )
    return (
        days.where(F.col("event_day") < F.col("file_day"))
        .groupBy("file_day", "event_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


LATE_ARRIVALS_SQL = """
SELECT file_day, event_day, count(*) AS n FROM (
  SELECT TRY_CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day,
         CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS event_day
  FROM play_log)
WHERE event_day < file_day GROUP BY file_day, event_day
"""
