"""How many things are open at once: running totals of changes over time, cut into days.

A window over a whole key would put all of a busy key's changes in order in one task. Here the days of
a key are summed first, and each day then starts from the total of the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_levels(spans: DataFrame, *keys: str) -> DataFrame:
    """Per key, the times between which the number of open spans stays the same: (keys, start, end, level).

    ``spans`` has ``start`` and ``end``; a span that ends as another one starts leaves the level unchanged, so
    neighbouring results always differ in level. Times without an open span are left out.
    """
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))]))
    changes = (
        spans.where(F.col("end") > F.col("start")).select(*keys, ends.alias("e"))
        .groupBy(*keys, "e.at").agg(F.sum("e.change").alias("change")).where("change != 0")
        .withColumn("day", F.to_date("at"))
    )
    in_order = Window.partitionBy(*keys).orderBy("day")
    days = changes.groupBy(*keys, "day").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        *keys, "day", F.lead("first").over(in_order).alias("next_day"),
        (F.sum("total").over(in_order) - F.col("total")).alias("before"),
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("at")
    running = changes.withColumns({"level": F.sum("change").over(in_day), "next": F.lead("at").over(in_day)})
    return running.join(days, [*keys, "day"]).select(
        *keys, F.col("at").alias("start"), F.coalesce("next", "next_day").alias("end"), (F.col("before") + F.col("level")).alias("level")
    ).where("level > 0")
