"""Surrogate keys: unique, gapless integers without a single-partition window.

A global ``row_number()`` pulls every row into one task, and ``monotonically_increasing_id``
is unique but has gaps and depends on partitioning. Instead:

1. Optionally range-partition and sort on the requested total order.
2. Materialize with a reliable ``checkpoint()`` so partition contents and order are fixed
   (range bounds are sampled, so recomputing could move rows between partitions).
3. Count rows per partition and take running sums: one small row per partition, broadcast.
4. Add each partition's starting offset to the row's position inside its partition.

Steps 3 and 4 are narrow: no shuffle after the optional range exchange.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpointing

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) | row-in-partition


def surrogate_keys(
    df: DataFrame,
    name: str,
    order: Sequence[str | Column] | None = None,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering every row ``start, start + 1, ...`` without gaps.

    With ``order`` (a total order, e.g. ending in a unique id) the numbering follows it and is
    the same on every run whatever the input partitioning. Without ``order`` the assignment is
    open but still unique and gapless, and no shuffle is needed.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    if order:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = df.checkpoint(eager=True)

    positioned = fixed.withColumn("_sk_part", F.spark_partition_id()).withColumn(
        "_sk_pos",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS),
    )
    counts = positioned.groupBy("_sk_part").count().orderBy("_sk_part").collect()
    starts = itertools.accumulate((r["count"] for r in counts), initial=start)
    offsets = spark.createDataFrame([(r["_sk_part"], at) for r, at in zip(counts, starts)], "_sk_part int, _sk_start long")
    return positioned.join(F.broadcast(offsets), "_sk_part").select(
        (F.col("_sk_start") + F.col("_sk_pos")).cast("long").alias(name), *fixed.columns
    )
