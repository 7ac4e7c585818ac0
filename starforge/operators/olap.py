"""OLAP helpers: grouping sets over an additive measure, top-k, and star joins.

Grouping sets are planned by Spark as an ``Expand`` that copies every input row once per set.
For an additive measure the copies are unnecessary: :func:`grouping_sets_sum` first sums the
measure at the finest grain (one partial + final hash aggregate, combined map-side), then
expands only those pre-aggregated rows. The result is identical and the fact is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, typed ``decimal(18,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast(MONEY)


def grouping_sets_sum(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    measure: str,
    out: str = "revenue",
) -> DataFrame:
    """Sum ``measure`` for each grouping set over ``dims``, with ``grouping_id``.

    ``grouping_id`` has one bit per dimension, the first dimension most significant, set to 1
    where that dimension is summed over (and therefore null in the row). A real null value
    is told apart from a subtotal by this id.
    """
    fine = df.groupBy(*dims).agg(F.sum(F.col(measure).cast(MONEY)).alias("_m"))
    gid = F.grouping_id(*dims).cast("int").alias("grouping_id")
    partial = [s for s in sets if len(s)]
    total = fine.agg(F.sum("_m").cast(MONEY).alias(out)).select(
        *[F.lit(None).cast(fine.schema[d].dataType).alias(d) for d in dims],
        F.lit(2 ** len(dims) - 1).alias("grouping_id"), out,
    )  # aggregated on its own, it has a row for an empty table too
    totals = [total] * (len(sets) - len(partial))
    if partial:
        grouped = fine.groupingSets([[F.col(c) for c in s] for s in partial], *dims)
        totals.insert(0, grouped.agg(gid, F.sum("_m").cast(MONEY).alias(out)))
    return reduce(DataFrame.unionAll, totals)


def rollup_sets(dims: Sequence[str]) -> list[list[str]]:
    """Prefix sets of a rollup: (a, b, c), (a, b), (a), ()."""
    return [list(dims[:i]) for i in range(len(dims), -1, -1)]


def cube_sets(dims: Sequence[str]) -> list[list[str]]:
    """All 2^n subsets of ``dims``."""
    out = []
    for mask in range(2 ** len(dims)):
        out.append([d for i, d in enumerate(dims) if not mask & (1 << (len(dims) - 1 - i))])
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as ``TakeOrderedAndProject``: no global sort).

    ``order`` should end in columns that make it total, so ties at the boundary give the
    same rows on every run.
    """
    return df.orderBy(*order).limit(k)


def star_join(fact: DataFrame, joins: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Join a fact to only the dimensions asked for: ``[(dimension, fact_key, dim_key), ...]``.

    Each dimension should be projected to its key and the attributes needed, under names
    unique in the result, so attributes of the same name in different dimensions (city,
    country) never clash. Spark broadcasts a dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides on the key.
    """
    out = fact
    for dim, fact_key, dim_key in joins:
        if fact_key == dim_key:
            out = out.join(dim, on=fact_key, how="inner")
        else:
            out = out.join(dim, out[fact_key] == dim[dim_key], "inner").drop(dim[dim_key])
    return out
