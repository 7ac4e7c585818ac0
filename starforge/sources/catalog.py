"""Read the source tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Readers return lazy DataFrames so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_TABLES = (
    "payment", "rental", "inventory", "film", "film_language", "renter",
    "address", "city", "store", "staff",
)
MUSIC_TABLES = ("play_log", "song_catalog")
ALL_TABLES = MUSIC_TABLES + RENTAL_TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, source_dir: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    """Several source tables of ``source_dir`` by name."""
    return {name: read_table(spark, source_dir, name) for name in names}
