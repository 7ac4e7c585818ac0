"""The music service's play star: staged logs and catalog -> songplays, users, songs, artists, time.

Plays are log rows whose ``page`` is exactly ``'NextSong'``. A play matches a catalog row when
its song equals the title and its artist equals the artist name, exactly (case, spaces and
Unicode form count; nulls never match). Repeated rows on either side each give their own
fact row; unmatched plays give none. The strict variant also requires the play length to
equal the catalog duration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.functions.calendar import epoch_ms_to_timestamp, weekday_sunday_zero
from starforge.functions.text import is_blank
from starforge.operators import validate as V
from starforge.operators.keyed import last_write_wins
from starforge.operators.keys import surrogate_keys
from starforge.operators.olap import top_k
from starforge.operators.runs import value_runs
from starforge.operators.skew import salted_join
from starforge.sources.catalog import read_table

SONGPLAY_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent",
)
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


def songplays_schema() -> str:
    return (
        "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
        "song_id string, artist_id string, session_id bigint, location string, user_agent string"
    )

# Required columns and character widths of the play star, checked before it is saved.
REQUIRED = {
    "songplays": [c for c in SONGPLAY_COLUMNS if c != "location"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id"],
    "time": ["time_id", "start_time", "hour", "day", "week", "month", "year", "weekday"],
}
WIDTHS = {
    "songplays": {"level": 4, "song_id": 20, "artist_id": 20},
    "users": {"first_name": 25, "last_name": 25, "gender": 1, "level": 4},
    "songs": {"song_id": 20, "artist_id": 20},
    "artists": {"artist_id": 20},
    "time": {},
}


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return events.where(F.col("page") == F.lit("NextSong"))


def logged_in(events: DataFrame) -> DataFrame:
    """Rows with a user id: not blank when ids are the client's text, not null once typed."""
    if isinstance(events.schema["user_id"].dataType, StringType):
        return events.where(~is_blank(F.col("user_id")))
    return events.where(F.col("user_id").isNotNull())


def user_id_number(c) -> F.Column:
    """The client's text user id as a number; blank or non-numeric text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("long")


def start_time(ts: str = "ts") -> F.Column:
    """Epoch milliseconds -> whole-second timestamp."""
    return epoch_ms_to_timestamp(F.col(ts))


def matched_plays(events: DataFrame, songs: DataFrame, strict: bool = False) -> DataFrame:
    """Plays joined to catalog rows on exact (title, artist name) and, if strict, duration.

    A very popular song concentrates its plays on one join key, so plays are spread by session and
    time as well (see :func:`starforge.operators.skew.salted_join`).
    """
    p = plays(events).select(
        "ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist", "length"
    )
    s = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"), "song_id", "artist_id",
    )
    play_keys, song_keys = ["song", "artist"], ["_title", "_artist"]
    if strict:
        play_keys, song_keys = play_keys + ["length"], song_keys + ["_duration"]
    joined = salted_join(p, s, play_keys, song_keys, spread_by=["session_id", "ts"])
    return joined.select(
        start_time().alias("start_time"),
        user_id_number("user_id").alias("user_id"),
        "level", "song_id", "artist_id", "session_id", "location", "user_agent",
    )


def build_songplays(events: DataFrame, songs: DataFrame, strict: bool = False, start: int = 0) -> DataFrame:
    """The play fact with a unique ``songplay_id`` from ``start``."""
    return surrogate_keys(matched_plays(events, songs, strict), "songplay_id", start=start).select(
        *SONGPLAY_COLUMNS
    )


def build_users(events: DataFrame) -> DataFrame:
    """Distinct user details of plays by logged-in users; two levels give two rows."""
    return (
        logged_in(plays(events))
        .select(
            user_id_number("user_id").alias("user_id"), "first_name", "last_name", "gender", "level"
        )
        .distinct()
    )


def build_songs(songs: DataFrame) -> DataFrame:
    """Distinct song rows of the catalog."""
    return songs.select(
        "song_id", "title", "artist_id", F.col("year").cast("smallint").alias("year"), "duration"
    ).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist detail rows; an artist with differing details has several rows."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(events: DataFrame) -> DataFrame:
    """Distinct play seconds with their calendar parts (no time_id yet)."""
    t = plays(events).select(start_time().alias("start_time")).distinct()
    st = F.col("start_time")
    return t.select(
        "start_time",
        F.hour(st).cast("smallint").alias("hour"),
        F.dayofmonth(st).cast("smallint").alias("day"),
        F.weekofyear(st).cast("smallint").alias("week"),
        F.month(st).cast("smallint").alias("month"),
        F.year(st).cast("smallint").alias("year"),
        weekday_sunday_zero(st).alias("weekday"),
    )


def number_time_rows(rows: DataFrame, start: int = 0) -> DataFrame:
    """Time rows numbered with ``time_id`` from ``start`` in start-time order."""
    ordered = surrogate_keys(rows, "time_id", order=["start_time"], start=start)
    return ordered.select("time_id", "start_time", "hour", "day", "week", "month", "year", "weekday")


def build_time(events: DataFrame, start: int = 0) -> DataFrame:
    """One row per distinct second with a play, matched or not, with ``time_id`` from ``start``."""
    return number_time_rows(time_rows(events), start)


@dataclass(frozen=True)
class PlayStar:
    """The five tables of the play star."""

    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    time: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_play_star(events: DataFrame, songs: DataFrame, strict: bool = False) -> PlayStar:
    return PlayStar(
        songplays=build_songplays(events, songs, strict),
        users=build_users(events),
        songs=build_songs(songs),
        artists=build_artists(songs),
        time=build_time(events),
    )


def play_star_constraint_report(star: PlayStar) -> DataFrame:
    """Missing required values and over-long text per table and column (empty when clean)."""
    parts = []
    for name, df in star.tables().items():
        parts.append(V.findings(name, "null_required", V.count_nulls(df, REQUIRED[name])))
        parts.append(V.findings(name, "too_long", V.count_too_long(df, WIDTHS[name])))
    return V.union_all(parts, V.FINDING_SCHEMA)


# ---- reports ----------------------------------------------------------------------------


def top_artist_names(plays_per_artist: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """Artist names by matched plays, each play counted once per detail row of its artist id.

    ``plays_per_artist`` (artist_id, plays) is counted before the join, which therefore sees a few
    rows per artist id instead of one per play.
    """
    joined = artists.select("artist_id", "name").join(plays_per_artist, "artist_id")
    counts = joined.groupBy("name").agg(F.sum("plays").cast("long").alias("artist_count"))
    return top_k(counts, [F.col("artist_count").desc(), F.col("name").asc_nulls_last()], k)


def gender_counts(events: DataFrame) -> DataFrame:
    """Plays per gender value; the null group counts non-null values, hence 0."""
    return (
        plays(events).groupBy("gender")
        .agg(F.count("gender").alias("gender_count"))
        .orderBy(F.col("gender_count").desc(), F.col("gender").asc_nulls_last())
    )


def hour_counts(time: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of day with the most distinct play seconds."""
    counts = time.groupBy("hour").agg(F.count("hour").alias("peak_hour_count"))
    return top_k(counts, [F.col("peak_hour_count").desc(), F.col("hour").asc()], k)


def latest_user_details(events: DataFrame) -> DataFrame:
    """One row per user with the details of their latest play (by ts, file name, then level)."""
    rows = logged_in(plays(events)).select(
        user_id_number("user_id").alias("user_id"), "first_name", "last_name", "gender", "level",
        "ts", "file_name",
    )
    latest = last_write_wins(rows, ["user_id"], ["ts", "file_name", "level"])
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def level_conflicts(users: DataFrame) -> DataFrame:
    """Users with more than one row in the users table, with the sorted distinct levels seen."""
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("level")).alias("levels"))
        .where(F.col("n") >= 2)
    )


def detail_conflicts(artists: DataFrame) -> DataFrame:
    """Artist ids with several detail rows; ``names`` counts distinct names, null included."""
    return (
        artists.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).cast("long").alias("names"),
        )
        .where(F.col("n") >= 2)
    )


def approx_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per artist text (HyperLogLog++, relative error ``rsd``)."""
    p = logged_in(plays(events)).where("artist IS NOT NULL")
    return p.groupBy("artist").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners")
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct logged-in users per calendar day of event time."""
    e = logged_in(events)
    return e.groupBy(F.to_date(start_time()).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


# ---- (spark, source_dir) entry points ---------------------------------------------------


def _log(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "play_log")


def _catalog(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "song_catalog")


def fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays matched to the catalog on exact title and artist name."""
    return build_songplays(_log(spark, source_dir), _catalog(spark, source_dir))


def fact_songplays_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays matched on title, artist name and exact length = duration."""
    return build_songplays(_log(spark, source_dir), _catalog(spark, source_dir), strict=True)


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_users(_log(spark, source_dir))


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_songs(_catalog(spark, source_dir))


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_artists(_catalog(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_time(_log(spark, source_dir))


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five artist names by matched plays.

    Plays are counted per song before they meet the catalog, so a song played everywhere is one row.
    """
    log, cat = _log(spark, source_dir), _catalog(spark, source_dir)
    per_song = plays(log).groupBy("song", "artist").agg(F.count("*").alias("plays"))
    matched = per_song.join(cat, (per_song["song"] == cat["title"]) & (per_song["artist"] == cat["artist_name"]))
    return top_artist_names(matched.groupBy("artist_id").agg(F.sum("plays").alias("plays")), build_artists(cat))


def plays_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_counts(_log(spark, source_dir))


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five hours of day by distinct play seconds."""
    return hour_counts(time_rows(_log(spark, source_dir)))


def users_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_user_details(_log(spark, source_dir))


def user_level_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_conflicts(build_users(_log(spark, source_dir)))


def artist_detail_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return detail_conflicts(build_artists(_catalog(spark, source_dir)))


def approx_artist_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_listeners(_log(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_users(_log(spark, source_dir))


def songplay_star_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required-value and width findings of the play star built from ``source_dir``."""
    return play_star_constraint_report(
        build_play_star(_log(spark, source_dir), _catalog(spark, source_dir))
    )


# ---- DuckDB SQL stating the same results over the source tables, used as tests ------

_PLAY_SECONDS = "make_timestamp((ts // 1000) * 1000000)"

DIM_USERS_SQL = """
SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> ''
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS SMALLINT) AS year, duration FROM song_catalog
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_TIME_SQL = f"""
WITH t AS (SELECT DISTINCT {_PLAY_SECONDS} AS start_time FROM play_log WHERE page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY start_time) - 1 AS BIGINT) AS time_id, start_time,
       CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
       CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
       CAST(year(start_time) AS SMALLINT) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
"""

TOP_ARTISTS_SQL = f"""
WITH fact AS (
  SELECT s.artist_id FROM play_log p
  JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong'),
a AS ({DIM_ARTISTS_SQL})
SELECT a.name, count(*) AS artist_count FROM a JOIN fact f ON a.artist_id = f.artist_id
GROUP BY a.name ORDER BY artist_count DESC, a.name NULLS LAST LIMIT 5
"""

PLAYS_BY_GENDER_SQL = """
SELECT gender, count(gender) AS gender_count FROM play_log WHERE page = 'NextSong'
GROUP BY gender ORDER BY gender_count DESC, gender NULLS LAST
"""

PEAK_HOURS_SQL = f"""
WITH t AS (SELECT DISTINCT {_PLAY_SECONDS} AS start_time FROM play_log WHERE page = 'NextSong')
SELECT CAST(hour(start_time) AS SMALLINT) AS hour, count(*) AS peak_hour_count
FROM t GROUP BY 1 ORDER BY peak_hour_count DESC, hour LIMIT 5
"""

USERS_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT TRY_CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(user_id AS BIGINT)
           ORDER BY ts DESC NULLS LAST, file_name DESC NULLS LAST, level DESC NULLS LAST,
                    first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> '')
WHERE rn = 1
"""

USER_LEVEL_CONFLICTS_SQL = f"""
SELECT user_id, count(*) AS n, list_sort(list(DISTINCT level) FILTER (WHERE level IS NOT NULL)) AS levels
FROM ({DIM_USERS_SQL}) GROUP BY user_id HAVING count(*) >= 2
"""

ARTIST_DETAIL_CONFLICTS_SQL = f"""
SELECT artist_id, count(*) AS n,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names
FROM ({DIM_ARTISTS_SQL}) GROUP BY artist_id HAVING count(*) >= 2
"""

# The play fact without its id column (ids are unique but their assignment is open).
SONGPLAYS_WITHOUT_ID_SQL = f"""
SELECT {_PLAY_SECONDS.replace('ts', 'p.ts')} AS start_time, TRY_CAST(p.user_id AS BIGINT) AS user_id,
       p.level, s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
FROM play_log p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong'
"""

SONGPLAYS_STRICT_WITHOUT_ID_SQL = SONGPLAYS_WITHOUT_ID_SQL.replace(
    "p.artist = s.artist_name", "p.artist = s.artist_name AND p.length = s.duration"
)


def session_summaries(events: DataFrame) -> DataFrame:
    """Per session with plays: its user, first and last play time, plays and distinct songs.

    ``user_id`` is the smallest user id text seen on the session's plays (a session belongs
    to one user). Counting distinct songs groups by (session, song) first, so no session's
    songs are gathered into one list.
    """
    p = plays(events).select("session_id", "user_id", "song", start_time().alias("t"))
    per_song = p.groupBy("session_id", "song").agg(
        F.min("user_id").alias("user_id"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_song.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
        F.sum("n").cast("long").alias("plays"),
        F.count("song").alias("songs"),
    )


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summaries(_log(spark, source_dir))


SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id, min({_PLAY_SECONDS}) AS first_play,
       max({_PLAY_SECONDS}) AS last_play, count(*) AS plays, count(DISTINCT song) AS songs
FROM play_log WHERE page = 'NextSong' GROUP BY session_id
"""


# Case-insensitive, trailing-space-insensitive comparison under which canonically equivalent
# Unicode spellings (composed or decomposed accents) are equal.
LOOSE_TEXT = "UNICODE_CI_RTRIM"


def artist_text_variants(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play artist texts that match no catalog artist name exactly but match one loosely.

    These are the plays the exact title-and-artist match drops because of case, trailing
    spaces or Unicode form. Plays are counted per artist text first; the distinct texts
    then meet the distinct catalog names in a collation-aware equi-join.
    """
    per_artist = plays(events).where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    names = songs.select(F.col("artist_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    unmatched = per_artist.join(names, per_artist["artist"] == names["name"], "left_anti")
    loose = F.collate(F.col("artist"), LOOSE_TEXT) == F.collate(F.col("name"), LOOSE_TEXT)
    return unmatched.join(names, loose, "inner").select("artist", "name", "plays")


def artist_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_text_variants(_log(spark, source_dir), _catalog(spark, source_dir))


ARTIST_NAME_MISMATCHES_SQL = """
WITH per_artist AS (
  SELECT artist, count(*) AS plays FROM play_log
  WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist),
names AS (SELECT DISTINCT artist_name AS name FROM song_catalog WHERE artist_name IS NOT NULL),
unmatched AS (SELECT * FROM per_artist WHERE artist NOT IN (SELECT name FROM names))
SELECT u.artist, n.name, u.plays FROM unmatched u JOIN names n
  ON lower(rtrim(nfc_normalize(u.artist), ' ')) = lower(rtrim(nfc_normalize(n.name), ' '))
"""


def level_runs(events: DataFrame) -> DataFrame:
    """Per logged-in user, the consecutive stretches of plays on one level, in play order.

    Play order is (ts, file_name, level); rows tied on all three share their level, so the
    runs do not depend on how ties fall. A user with a large share of all plays is spread
    over many tasks (see :func:`starforge.operators.runs.value_runs`).
    """
    p = logged_in(plays(events)).select(
        user_id_number("user_id").alias("user_id"), "ts", "file_name", "level"
    )
    return value_runs(p, "user_id", ["ts", "file_name", "level"], "level")


def user_level_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_runs(_log(spark, source_dir))


def level_durations(events: DataFrame) -> DataFrame:
    """Per user and level: number of stretches on it, and their total length in milliseconds.

    A stretch lasts until the first play of the user's next one, the last stretch until the last play.
    """
    following = F.lead("first_ts").over(Window.partitionBy("user_id").orderBy("run"))
    lasted = F.coalesce(following, F.col("last_ts")) - F.col("first_ts")
    return level_runs(events).withColumn("lasted", lasted).groupBy("user_id", "level").agg(
        F.count(F.lit(1)).alias("stretches"), F.sum("lasted").alias("duration_ms")
    )


def user_level_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_durations(_log(spark, source_dir))


USER_LEVEL_RUNS_SQL = """
WITH p AS (
  SELECT TRY_CAST(user_id AS BIGINT) AS user_id, ts, file_name, level FROM play_log
  WHERE page = 'NextSong' AND user_id IS NOT NULL AND user_id <> ''),
c AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(level) OVER w IS NOT DISTINCT FROM level)
                 THEN 0 ELSE 1 END AS chg
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, file_name, level)),
r AS (
  SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY ts, file_name, level
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM c)
SELECT user_id, CAST(run AS BIGINT) AS run, any_value(level) AS level, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS rows
FROM r GROUP BY user_id, run
"""
