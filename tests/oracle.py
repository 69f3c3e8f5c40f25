"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in Path(source_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.to_integral_value() or True else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def compare(df, source_dir: str, sql: str) -> tuple[int, int, list, list]:
    """Rows only in Spark and only in DuckDB, over the columns the SQL returns."""
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    from collections import Counter
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())
    only_sql = list((w - g).elements())
    return len(got), len(want), only_spark, only_sql
