"""The salted join equals the plain inner join, whatever the skew."""

from __future__ import annotations

from pyspark.sql import functions as F
from starforge.plans.songplays import matched_plays


def _skewed(spark):
    # A third of the rows share one key; a few keys are absent from the small side or null.
    large = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"S{i}") for i in range(0, 50, 2)] + [(None, "N")],
        "skey string, label string",
    )
    return large, small


def test_play_matching_with_hot_songs_split(spark):
    # Made-up plays: one song is played in a third of all events.
    events = spark.range(600).select(
        F.lit("NextSong").alias("page"), F.col("id").alias("ts"), F.lit("1").alias("user_id"),
        F.lit("free").alias("level"), F.lit(1).cast("long").alias("session_id"), F.lit("x").alias("location"),
        F.lit("agent").alias("user_agent"),
        F.when(F.col("id") % 3 == 0, F.lit("Hit")).otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string"))).alias("song"),
        F.lit("Band").alias("artist"), F.lit(200.0).alias("length"),
    )
    songs = spark.createDataFrame(
        [("Hit", "Band", 200.0, "SO1", "AR1"), ("s1", "Band", 201.0, "SO2", "AR1"), ("s2", "Band", 200.0, "SO3", "AR1")],
        "title string, artist_name string, duration double, song_id string, artist_id string",
    )
    for strict in (False, True):
        found = matched_plays(events, songs, strict).groupBy("song_id").count().collect()
        plays = events.where("song in ('s1', 's2', 'Hit')").groupBy("song").count().collect()
        names = {"Hit": "SO1", "s1": "SO2", "s2": "SO3"}
        wanted = {names[r.song]: r["count"] for r in plays if not (strict and r.song == "s1")}
        assert {r.song_id: r["count"] for r in found} == wanted and wanted["SO1"] == 200
