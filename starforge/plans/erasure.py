"""Delete departed users from every saved table that holds them.

The play star's user tables, its staged events and the keyed tables are published as one set. Erasing
users publishes the set without their rows, from the saved tables and not from the log, so a row that a
user's later one had replaced never comes back. Songs, artists and time hold no user.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import event_tables, songplays
from starforge.session import new_work_dir
from starforge.sources.catalog import read_table
from starforge.sources.published import PublishedTables


def user_tables(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The tables that hold a ``user_id``, by name."""
    return {
        "staging_events": events,
        "songplays": songplays.build_songplays(events, songs),
        "users": songplays.build_users(events),
        "session_item": event_tables.session_item_lookup_table(events),
        "user_session": event_tables.user_session_table(events),
        "song_user": event_tables.song_user_table(events),
    }


def departed_users(events: DataFrame) -> DataFrame:
    """Ids of users who have cancelled."""
    ids = events.where(F.col("auth") == "Cancelled").select(songplays.user_id_number("user_id").alias("user_id"))
    return ids.where("user_id IS NOT NULL").distinct()


def without_users(tables: Mapping[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The rows of ``tables`` whose ``user_id`` is none of ``ids``.

    The ids are saved first. Spark then knows how few they are and brings them to the tables' rows, where it
    would otherwise judge them by the log they come from and shuffle every table.
    """
    path = new_work_dir(ids.sparkSession, "erased_ids")
    ids.select(F.col("user_id").cast("long").alias("_gone")).distinct().write.parquet(path)
    gone = ids.sparkSession.read.schema("_gone long").parquet(path)
    return {
        name: rows.join(gone, songplays.user_id_number("user_id") == F.col("_gone"), "left_anti") for name, rows in tables.items()
    }


def erase_users(published: PublishedTables, ids: DataFrame) -> DataFrame:
    """Publish the current tables without the users in ``ids``; returns (table_name, erased, kept) for each.

    ``user_id`` is compared as an integer, so rows without a readable one stay. Erasing the same users again
    erases nothing. The versions before still hold the users until the folders that
    :meth:`PublishedTables.older_versions` names are deleted.
    """
    before = published.current()
    if before is None:
        raise ValueError(f"no tables are published under {published.path}")
    after = published.publish(without_users(before, ids))
    counts = [(name, before[name].count(), after[name].count()) for name in before]  # from the files' footers
    return published.spark.createDataFrame([(name, n - kept, kept) for name, n, kept in counts], "table_name string, erased long, kept long")


def user_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save the user tables of ``source_dir`` and erase all users who have cancelled."""
    events = read_table(spark, source_dir, "play_log")
    published = PublishedTables(spark, new_work_dir(spark, "user_tables"))
    saved = published.publish(user_tables(events, read_table(spark, source_dir, "song_catalog")))
    return erase_users(published, departed_users(saved["staging_events"]))


# ---- DuckDB SQL stating the same result over the source tables, used as a test ------

# Keyed tables keep the latest of their key's rows, by time and file, then by the greatest of the other values.
USER_ERASURE_SQL = """
WITH gone AS (SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS id FROM play_log WHERE auth = 'Cancelled'),
plays AS (SELECT * FROM play_log WHERE page = 'NextSong'),
heard AS (SELECT * FROM play_log WHERE artist <> ''),
held AS (
  SELECT 'staging_events' AS table_name, user_id FROM play_log
  UNION ALL SELECT 'songplays', user_id FROM plays JOIN song_catalog ON song = title AND artist = artist_name
  UNION ALL SELECT 'users', CAST(id AS VARCHAR) FROM (
    SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS id, first_name, last_name, gender, level FROM plays WHERE user_id <> '')
  UNION ALL SELECT 'session_item', max(user_id) FROM (
    SELECT *, dense_rank() OVER (PARTITION BY session_id, item_in_session ORDER BY ts DESC, file_name DESC) AS r FROM heard)
    WHERE r = 1 GROUP BY session_id, item_in_session
  UNION ALL SELECT 'user_session', user_id FROM (SELECT DISTINCT user_id, session_id, item_in_session FROM heard)
  UNION ALL SELECT 'song_user', user_id FROM (SELECT DISTINCT song, user_id FROM heard))
SELECT table_name, count(*) FILTER (id IS NOT NULL) AS erased, count(*) FILTER (id IS NULL) AS kept
FROM held LEFT JOIN gone ON TRY_CAST(held.user_id AS BIGINT) = gone.id GROUP BY table_name
"""
