"""Jobs without exact SQL: estimates within their bound, reports against direct counts."""

from __future__ import annotations

import os

from starforge.plans import songplays
from tests.compare import duck


def test_approx_listeners_within_five_percent(spark, sf001):
    got = {r.artist: r.listeners for r in songplays.approx_artist_listeners(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT artist, count(DISTINCT user_id) FROM play_log "
        "WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> '' GROUP BY artist"
    ).fetchall())
    assert set(got) == set(exact)
    for artist, n in exact.items():
        assert abs(got[artist] - n) <= 0.05 * n


def test_approx_daily_users_within_five_percent(spark, sf001):
    got = {r.day: r.users for r in songplays.approx_daily_active_users(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE), count(DISTINCT user_id) "
        "FROM play_log WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_play_star_report_matches_direct_counts(spark, sf001):
    got = {
        (r.table_name, r.column_name, r.finding): r.n
        for r in songplays.songplay_star_constraint_report(spark, sf001).collect()
    }
    con = duck(sf001)
    users = (
        "(SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level "
        "FROM play_log WHERE page = 'NextSong' AND user_id <> '')"
    )
    expected = {}
    for col in ("user_id", "first_name", "last_name", "gender", "level"):
        n = con.sql(f"SELECT count(*) FROM {users} WHERE {col} IS NULL").fetchall()[0][0]
        if n:
            expected[("users", col, "null_required")] = n
    for col, width in (("first_name", 25), ("last_name", 25), ("gender", 1), ("level", 4)):
        n = con.sql(f"SELECT count(*) FROM {users} WHERE length({col}) > {width}").fetchall()[0][0]
        if n:
            expected[("users", col, "too_long")] = n
    assert {k: v for k, v in got.items() if k[0] == "users"} == expected
    assert expected, "the test data has over-long first names and long levels"


def test_schema_profile_counts(spark, sf001):
    from starforge.plans import quality

    rows = {(r.table_name, r.column_name): r for r in quality.schema_conformance(spark, sf001).collect()}
    con = duck(sf001)
    nulls, width = con.sql("SELECT count(*) FILTER (WHERE artist IS NULL), max(length(artist)) FROM play_log").fetchall()[0]
    row = rows[("play_log", "artist")]
    assert (row.null_count, row.max_length, row.data_type) == (nulls, width, "string")
    assert rows[("film", "special_features")].data_type == "array<string>"
    assert rows[("payment", "amount")].data_type == "decimal(5,2)"
    assert os.path.isdir(sf001)
