"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("battles", "battle_lines", "cards", "patches")


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return normalize(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in df.collect())


def duck_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normalize(v, digits) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    """Assert equal column names and equal row multisets (floats to ``digits`` significant digits)."""
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, f"columns differ:\n spark {df.columns}\n duck  {names}"
    got = spark_rows(df, digits)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} duck {sum(expected.values())}\n"
            f" only in duck: {missing}\n only in spark: {extra}")
