"""Remodelling: nested table -> 1NF -> 2NF -> 3NF, and back to wide tables.

Normal forms are produced as plain DataFrame transformations: a list column explodes into
rows, repeating groups move to child tables numbered with gapless surrogate keys, and a
repeated attribute moves to a lookup numbered by first appearance. Rejoining the parts and
comparing multisets shows the split lost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import surrogate_keys


def normalize_1nf(df: DataFrame, list_column: str, element: str, position: str = "position") -> DataFrame:
    """One row per list element with its position from 0; an empty or null list keeps one row
    with null position and element."""
    others = [c for c in df.columns if c != list_column]
    return df.select(*others, F.posexplode_outer(list_column).alias(position, element)).select(
        *others, F.col(position).cast("int").alias(position), element
    )


def normalize_2nf(
    first: DataFrame,
    key: str,
    parent_columns: Sequence[str],
    child_columns: Sequence[str],
    child_id: str,
    position: str = "position",
) -> tuple[DataFrame, DataFrame]:
    """Split a 1NF table into a parent (one row per key) and a numbered child table.

    The child has one row per 1NF row with an element, numbered from 1 in (key, position)
    order.
    """
    parent = first.select(key, *parent_columns).distinct()
    elements = first.where(F.col(position).isNotNull()).select(key, position, *child_columns)
    child = surrogate_keys(elements, child_id, order=[key, position], start=1)
    return parent, child.select(child_id, key, *child_columns)


def normalize_3nf(
    parent: DataFrame, attribute: str, lookup_id: str, lookup_name: str, order: str
) -> tuple[DataFrame, DataFrame]:
    """Move a repeated attribute to a lookup numbered by first appearance (smallest ``order``).

    Returns (new parent with ``lookup_id`` in place of ``attribute``, lookup). Null values
    get no lookup entry and a null id.
    """
    firsts = (
        parent.where(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(F.min(order).alias("_first"))
    )
    lookup = surrogate_keys(firsts, lookup_id, order=["_first", attribute], start=1).select(
        lookup_id, F.col(attribute).alias(lookup_name)
    )
    ids = lookup.select(F.col(lookup_name).alias(attribute), lookup_id)
    cols = [lookup_id if c == attribute else c for c in parent.columns]
    return parent.join(ids, attribute, "left").select(*cols), lookup
