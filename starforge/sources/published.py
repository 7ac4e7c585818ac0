"""Sets of saved tables that are replaced as a whole.

Each version of a set has a folder of its own, and a record made last says that it is complete. So readers
get all tables of one version or of the one before, a load that stops leaves no trace for them, and queries
that still read an older version can finish. Versions that nobody reads any more may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PublishedTables:
    """The versions of a set of tables under ``path``. Several writers may publish at a time; the last one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, tables: Mapping[str, DataFrame], label: str = "") -> dict[str, DataFrame]:
        """Save ``tables`` in their order and make them current; returns the saved tables.

        ``label`` tells what they were made from, for readers that need just that.
        """
        version = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{version}/{name}")
        record = self.spark.range(1).select(
            F.lit(version).alias("version"), F.lit(label).alias("label"), F.array(*map(F.lit, tables)).alias("tables"),
            F.current_timestamp().alias("published"),
        )
        record.write.mode("append").parquet(f"{self.path}/published")
        return self._read(version, list(tables))

    def current(self, label: str | None = None) -> dict[str, DataFrame] | None:
        """The tables published last, of those with ``label`` if one is given; None if there are none."""
        try:
            records = self.spark.read.parquet(f"{self.path}/published")
        except AnalysisException:  # nothing has been published yet
            return None
        if label is not None:
            records = records.where(F.col("label") == label)
        last = records.agg(F.max(F.struct("published", "version", "tables")).alias("last")).first()["last"]
        return self._read(last["version"], last["tables"]) if last else None

    def older_versions(self) -> DataFrame:
        """The folders of all complete versions but the current one: (folder, published), for a clean-up job."""
        records = self.spark.read.parquet(f"{self.path}/published")
        last = records.agg(F.max(F.struct("published", "version")).alias("last")).first()["last"]
        older = records.where(F.col("version") != last["version"])
        return older.select(F.concat(F.lit(f"{self.path}/"), "version").alias("folder"), "published")

    def _read(self, version: str, names: list[str]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(f"{self.path}/{version}/{name}") for name in names}
