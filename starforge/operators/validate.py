"""Validation jobs: constraints a warehouse load would enforce, checked as Spark scans.

Each check returns a DataFrame of findings (empty when the data is clean), so a pipeline can
refuse to write when a check finds rows. Counting checks over many columns run as a single
aggregation so the table is read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINDING_SCHEMA = "table_name string, column_name string, finding string, n bigint"
COUNT_SCHEMA = "column_name string, n bigint"


def _unpivot_counts(counts: DataFrame, names: Sequence[str], label: str = "column_name") -> DataFrame:
    """One (name, n) row per counted column, keeping only positive counts."""
    stacked = counts.unpivot([], list(names), label, "n")
    return stacked.where(F.col("n") > 0).select(F.col(label), F.col("n").cast("long"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column with at least one null: (column_name, n). Blank text is not null."""
    if not columns:
        return df.sparkSession.createDataFrame([], COUNT_SCHEMA)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, columns)


def count_too_long(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Per text column with values longer than its width in characters: (column_name, n)."""
    if not widths:
        return df.sparkSession.createDataFrame([], COUNT_SCHEMA)
    counts = df.agg(
        *[F.count_if(F.char_length(F.col(c)) > F.lit(w)).alias(c) for c, w in widths.items()]
    )
    return _unpivot_counts(counts, list(widths))


def count_out_of_range(df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Per column whose non-null values do not fit ``targets[column]`` (a type name): (column, n)."""
    counts = df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c)
            for c, t in targets.items()
        ]
    )
    return _unpivot_counts(counts, list(targets))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with their row count ``n``; null keys form a value."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` has no ``parent_col`` in ``parent``."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_parent_key"), "left_anti"
    )


def key_findings(table: str, df: DataFrame, key: str | None, required: Sequence[str]) -> DataFrame:
    """Duplicate-key and missing-value findings of one table in a single aggregation pass.

    With a ``key``, rows are first counted per key value (partial aggregation, so a hot key
    is combined map-side) together with per-key null counts; a second, tiny aggregation then
    sums rows of keys held more than once and the nulls per column. Returns
    (table_name, column_name, finding, n) rows with n > 0.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)]
    labels, totals = [], []
    if key is not None:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
        totals.append(F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)).alias("_dup"))
        labels.append(("_dup", key, "duplicate_key"))
        totals += [F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(required))]
        summary = per_key.agg(*totals)
    else:
        summary = df.agg(*nulls)
    labels += [(f"_null_{i}", c, "null_required") for i, c in enumerate(required)]
    if not labels:
        return df.sparkSession.createDataFrame([], FINDING_SCHEMA)
    entries = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("finding"),
                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n"))
        for name, col, kind in labels
    ])
    return summary.select(F.inline(entries)).where(F.col("n") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "finding", "n"
    )


def orphan_count(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Number of child rows whose non-null ``child_col`` has no parent, as one row (n).

    Child rows are counted per key value first, so only distinct keys meet the parent keys.
    """
    per_key = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    missing = per_key.join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n"))


def findings(table: str, finding: str, counts: DataFrame) -> DataFrame:
    """Label (column_name, n) counts as findings of one table and kind."""
    return counts.select(
        F.lit(table).alias("table_name"), "column_name", F.lit(finding).alias("finding"), "n"
    )


def union_all(frames: Sequence[DataFrame], schema: str) -> DataFrame:
    """Union of DataFrames of one schema (an empty frame of ``schema`` when there are none)."""
    frames = list(frames)
    if not frames:
        from pyspark.sql import SparkSession

        return SparkSession.active().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def multiset_difference(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str, columns: Sequence[str]
) -> DataFrame:
    """Rows whose number of copies differs between two results.

    One row per differing value: ``side`` names the result with more copies and ``n`` the
    surplus. Both sides are counted per value (partial aggregation, no row-by-row compare),
    then joined on the value with null-safe equality. Empty when the multisets agree.
    """
    cols = list(columns)
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_left"))
    # Right-side columns get their own names, so the two sides may share lineage.
    rc = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n_right")).select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], "_n_right"
    )
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    joined = lc.join(rc, cond, "full_outer")
    values = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in cols]
    diff = F.coalesce(F.col("_n_left"), F.lit(0)) - F.coalesce(F.col("_n_right"), F.lit(0))
    out = joined.select(*values, diff.alias("_diff"))
    # A value present on one side only has all-null columns on the other; coalesce picks the
    # present side. Values whose copies agree are dropped.
    out = out.where(F.col("_diff") != 0)
    return out.select(
        F.when(F.col("_diff") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        *cols,
        F.abs(F.col("_diff")).cast("long").alias("n"),
    )


def simple_type_name(dt: T.DataType) -> str:
    """Lower-case SQL type name such as 'bigint', 'decimal(5,2)', 'array<string>'."""
    return dt.simpleString()


def schema_profile(table: str, df: DataFrame) -> DataFrame:
    """Per column: declared type and nullability beside null count and greatest text length.

    One aggregation pass over the table computes every column's null count and, for text
    columns, the greatest length in characters; the wide result is unpivoted to rows.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(f"`{f.name}`"))).cast("int").alias(f"w{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"w{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(simple_type_name(f.dataType)).alias("data_type"),
                F.lit(bool(f.nullable)).alias("nullable"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                F.col(f"w{i}").alias("max_length"),
                F.lit(i).alias("ordinal"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows)).select(
        F.lit(table).alias("table_name"),
        "column_name",
        "data_type",
        "nullable",
        "null_count",
        "max_length",
    )
