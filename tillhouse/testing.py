"""Helpers to compare a Spark job's rows with rows stated another way.

Results are compared as multisets of rows: values are normalised so that an
exact decimal, a timestamp with or without zone and a date from either engine
compare equal when they denote the same value.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from collections.abc import Iterable, Sequence


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return decimal.Decimal(repr(value)).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return decimal.Decimal(value)
    return value


def row_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(tables_root: str, names: Iterable[str], sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over ``<tables_root>/<name>.parquet`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing from job: {missing}\nunexpected in job: {extra}"
