"""Helpers to check a job against SQL that states its result, run in DuckDB.

Used by the test suite: the job's output and the SQL's are compared as multisets of rows, with
floating point values compared to a relative tolerance.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

from evenkeel.schemas import TABLES


def duckdb_tables(tables: str):
    """A DuckDB connection with every input table in ``tables`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of_spark(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v, digits) for v in row) for row in cur.fetchall())


def compare(df: DataFrame, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Compare a job's rows with the SQL's; returns (equal, description of the differences)."""
    names, expected = rows_of_sql(con, sql, digits)
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    got = rows_of_spark(df.select(*names), digits)
    if got == expected:
        return True, f"{sum(got.values())} rows equal"
    missing = expected - got
    extra = got - expected
    return False, (
        f"{sum(got.values())} vs {sum(expected.values())} rows; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
