"""Connected components of an undirected graph given as a table of links.

Alternates two steps until the links stop changing: every node passes its smallest neighbour on
to its larger neighbours, then to its smaller ones. The links shrink to stars around the
smallest node of each component in about log(size) rounds. A node's minimum is a partial
aggregation and comes back through a join, so a node with very many links is never one task's
group. Each round is written under the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpointing


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node``, ``component`` (its smallest node) for every node with a link.

    ``links`` has two long columns. Links with a null end and links of a node to itself are
    ignored; an empty table gives an empty result.
    """
    ensure_checkpointing(links.sparkSession)
    a, b = links.columns
    now = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.union(least).distinct().checkpoint()
        before, state = state, _state(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct()
    )
