"""Append matched plays to the play fact as log files arrive.

Each micro-batch's plays are joined to the static song catalog with the same exact title and
artist match as the batch fact. Each batch numbers its rows gaplessly
from ``batch_id * 2^40`` and overwrites its own folder, so ids stay unique across batches and
a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.songplays import SONGPLAY_COLUMNS, build_songplays, songplays_schema
from starforge.streaming.common import log_line_stream, parse_play_log, read_batches

BATCH_ID_SPAN = 1 << 40


def start_songplays_append(
    spark: SparkSession, root: str, songs: DataFrame, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start the append query over JSON-lines log files under ``root``; returns the query."""
    rows = parse_play_log(log_line_stream(spark, root, max_files_per_trigger)).where(F.col("_ok"))
    catalog = songs.select("title", "artist_name", "duration", "song_id", "artist_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fact = build_songplays(batch, catalog, start=batch_id * BATCH_ID_SPAN)
        fact.write.mode("overwrite").parquet(f"{out}/songplays/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def songplays_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/songplays", songplays_schema()).select(*SONGPLAY_COLUMNS)
