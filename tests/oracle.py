"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cohortspark.sources.tables import OPTIONAL, TABLE_NAMES


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *OPTIONAL):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    columns = list(rel.columns)
    return columns, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a description."""
    columns, expected = rows_of_sql(con, sql)
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {columns}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    return (
        f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
        f"missing e.g. {missing}; unexpected e.g. {extra}"
    )
