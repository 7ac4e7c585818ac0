"""Streaming jobs: restarts with new files neither lose nor repeat rows; late rows never win."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starforge.streaming import log_ingest, songplays_append


def _event(session, item, ts, level="paid", song="S", artist="A", page="NextSong", user="7"):
    # Made-up log event for the test.
    return {
        "artist": artist, "auth": "Logged In", "first_name": "Ann", "gender": "F",
        "item_in_session": item, "last_name": "Lee", "length": 200.5, "level": level,
        "location": "X", "method": "PUT", "page": page, "registration": 1.0,
        "session_id": session, "song": song, "status": 200, "ts": ts, "user_agent": "ua", "user_id": user,
    }


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_ingest_restarts_take_only_new_files(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(root, "d1/a.json", [json.dumps(_event(1, 0, 1000)), json.dumps(_event(1, 0, 1000)), "{bad", '{"ts": "abc"}'])
    log_ingest.start_log_ingest(spark, root, out, os.path.join(out, "_cp")).awaitTermination()
    _write(root, "d0/late.json", [json.dumps(_event(2, 0, 500))])
    log_ingest.start_log_ingest(spark, root, out, os.path.join(out, "_cp")).awaitTermination()
    log_ingest.start_log_ingest(spark, root, out, os.path.join(out, "_cp")).awaitTermination()
    staged = log_ingest.staging_table(spark, out)
    assert sorted((r.session_id, r.ts, r.file_name) for r in staged.collect()) == [
        (1, 1000, "d1/a.json"), (1, 1000, "d1/a.json"), (2, 500, "d0/late.json")
    ]
    refused = sorted((r.file_name, r.line) for r in log_ingest.quarantine_table(spark, out).collect())
    assert refused == [("d1/a.json", '{"ts": "abc"}'), ("d1/a.json", "{bad")]


def test_songplays_append_ids_unique_across_batches(spark, scratch):
    root, out = os.path.join(scratch, "in3"), os.path.join(scratch, "out3")
    songs = spark.createDataFrame([("S", "A", 200.5, "SO1", "AR1")], "title string, artist_name string, duration double, song_id string, artist_id string")
    for i in range(3):
        _write(root, f"f{i}.json", [json.dumps(_event(i, j, 1000 * i + j)) for j in range(4)] + [json.dumps(_event(i, 9, 1, song="none"))])
        songplays_append.start_songplays_append(spark, root, songs, out, os.path.join(out, "_cp")).awaitTermination()
    rows = songplays_append.songplays_table(spark, out)
    assert rows.count() == 12
    assert rows.select("songplay_id").distinct().count() == 12
    assert rows.where(F.col("song_id") != "SO1").count() == 0
