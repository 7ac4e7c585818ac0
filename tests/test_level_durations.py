"""Time on each level, against a direct walk over each user's plays."""

from __future__ import annotations

from collections import defaultdict

from starforge.plans.songplays import user_level_durations


def test_durations_equal_a_direct_walk(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/play_log.parquet").where("page = 'NextSong' and trim(user_id) != ''")
    plays = defaultdict(list)
    for r in log.select("user_id", "ts", "file_name", "level").distinct().collect():
        plays[int(r.user_id)].append((r.ts, r.file_name, r.level))
    wanted = defaultdict(lambda: [0, 0])
    for user, rows in plays.items():
        rows.sort()
        starts = [i for i, r in enumerate(rows) if i == 0 or r[2] != rows[i - 1][2]]
        for i, after in zip(starts, [*starts[1:], len(rows) - 1]):
            wanted[user, rows[i][2]][0] += 1
            wanted[user, rows[i][2]][1] += rows[after][0] - rows[i][0]
    found = {(r.user_id, r.level): [r.stretches, r.duration_ms] for r in user_level_durations(spark, sf0001).collect()}
    assert found == dict(wanted)
