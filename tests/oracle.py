"""Compare a Spark result with oracle SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in range(len(columns))) for r in rows), key=repr)


def assert_matches(df, source_dir: str, sql: str, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    sql_columns, sql_rows = duckdb_rows(source_dir, sql)
    columns = columns or df.columns
    spark_rows = [tuple(r[c] for c in columns) for r in df.collect()]
    sql_index = [sql_columns.index(c) for c in columns]
    sql_rows = [tuple(r[i] for i in sql_index) for r in sql_rows]
    got = normalized(spark_rows, columns)
    want = normalized(sql_rows, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"first mismatches: {mismatches[:5]}"
