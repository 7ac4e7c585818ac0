"""Stream arriving log files into a staging table; unparsable lines go to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.files import relative_path
from starforge.streaming.common import PLAY_LOG_SCHEMA, log_line_stream, parse_play_log, read_batches

STAGING_COLUMNS = [f.name for f in PLAY_LOG_SCHEMA.fields] + ["file_name"]


def start_log_ingest(
    spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest query: JSON lines under ``root`` -> ``out/staging`` and ``out/quarantine``.

    The schema is declared (nothing inferred). Each micro-batch overwrites its own
    ``batch=<id>`` folder in both outputs, so a batch replayed after a restart replaces its
    earlier partial output instead of adding to it; the file source's checkpoint makes
    every file belong to exactly one batch. Late files and old events are taken as they
    come. Returns the running ``StreamingQuery``.
    """
    parsed = parse_play_log(log_line_stream(spark, root, max_files_per_trigger)).withColumn(
        "file_name", relative_path(F.col("file_path"), root)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("_ok")).select(*STAGING_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/staging/batch={batch_id}"
        )
        batch.where(~F.col("_ok")).select("file_name", "line").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staging_table(spark: SparkSession, out: str) -> DataFrame:
    """The staging rows written so far."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PLAY_LOG_SCHEMA.fields)
    return read_batches(spark, f"{out}/staging", schema + ", file_name string").select(*STAGING_COLUMNS)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Unparsable lines with the file they came from."""
    return read_batches(spark, f"{out}/quarantine", "file_name string, line string").select("file_name", "line")
