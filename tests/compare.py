"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "play_log", "song_catalog", "payment", "rental", "inventory", "film", "film_language",
    "renter", "address", "city", "store", "staff",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = rows_of(spark_df.collect())
    want = rows_of(con.sql(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
