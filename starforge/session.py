"""Where jobs keep the tables they save.

Jobs that save tables (stars, keyed tables, staging copies) write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so reruns and
concurrent runs never collide, and nothing is ever written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder configured for this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (for example on the "
            "cluster's distributed file system) where jobs may save tables and checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, label: str, *parts: str) -> str:
    """A folder under :func:`work_root` that is the same for the same label and inputs.

    Used for saved tables that later queries reuse instead of rebuilding (for example the
    sales star built from one source folder).
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex[:16]
    return f"{work_root(spark)}/starforge/{label}-{key}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write under the configured shared folder.

    When the session names ``spark.checkpoint.dir`` but its context has no checkpoint folder
    yet, the context is pointed at that same folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
