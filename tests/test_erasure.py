"""Erasing users from the saved tables, on made-up events and against SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import erasure
from starforge.sources.published import PublishedTables
from tests.compare import assert_same, duck

EVENTS = (
    "user_id string, session_id long, item_in_session int, ts long, song string, artist string, auth string, page string, "
    "first_name string, last_name string, gender string, level string, location string, user_agent string, length double, file_name string"
)


def _event(user, session, item, ts, song="S", auth="Logged In", page="NextSong"):
    artist = "A" if page == "NextSong" else None
    return (user, session, item, ts, song if artist else None, artist, auth, page, "F", "L", None, "free", "x", "ua", 1.0, "f")


def test_erased_users_leave_every_table_and_replaced_rows_stay_gone(spark, scratch):
    # Made-up events: user 7 leaves, after taking over the place of a row of user 8.
    rows = [
        _event("7", 1, 0, 20), _event("8", 1, 0, 10), _event("8", 2, 0, 30), _event("07", 3, 0, 40), _event("", 4, 0, 50),
        _event(None, 4, 1, 60), _event("7", 5, 0, 70, auth="Cancelled", page="Cancel"), _event("", 6, 0, 80, auth="Cancelled", page="Cancel"),
    ]
    songs = spark.createDataFrame([("S", "A", 1.0, "SO1", "AR1")], "title string, artist_name string, duration double, song_id string, artist_id string")
    published = PublishedTables(spark, scratch)
    with pytest.raises(ValueError):
        erasure.erase_users(published, spark.range(1).withColumnRenamed("id", "user_id"))
    saved = published.publish(erasure.user_tables(spark.createDataFrame(rows, EVENTS), songs))
    gone = erasure.departed_users(saved["staging_events"])
    assert [r.user_id for r in gone.collect()] == [7]
    report = {r.table_name: (r.erased, r.kept) for r in erasure.erase_users(published, gone).collect()}
    assert report == {
        "staging_events": (3, 5), "songplays": (2, 4), "users": (1, 1), "session_item": (2, 3), "user_session": (2, 4), "song_user": (2, 3),
    }
    left = published.current()["session_item"].select("session_id", "user_id").collect()
    assert sorted((r.session_id, r.user_id or "") for r in left) == [(2, "8"), (4, ""), (4, "")]
    again = erasure.erase_users(published, gone).collect()
    assert {r.table_name: (r.erased, r.kept) for r in again} == {name: (0, kept) for name, (_, kept) in report.items()}
    older = [r.folder for r in published.older_versions().collect()]
    assert len(older) == 2 and all(os.path.isdir(folder) for folder in older)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, size):
    path = os.path.join(data_root, size)
    assert_same(erasure.user_erasure(spark, path), duck(path), erasure.USER_ERASURE_SQL)


def test_few_ids_out_of_a_large_table_do_not_shuffle_the_tables(spark):
    ids = spark.range(1_000_000).where("id % 500000 = 7").withColumnRenamed("id", "user_id")
    rows = spark.range(2_000_000).select(F.col("id").cast("string").alias("user_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        left = erasure.without_users({"rows": rows}, ids)["rows"]
        assert "BroadcastHashJoin" in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 1_999_998
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
