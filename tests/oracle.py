"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from agora.sources.tables import LOOKUP_SCHEMAS, TABLE_NAMES


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *LOOKUP_SCHEMAS):
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (datetime, date)):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def sql_rows(location: str, sql: str):
    con = duck(location)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, location: str, sql: str, ordered: bool = False):
    cols, expected = sql_rows(location, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = rows_of(got), rows_of(expected)
        if a != b:
            missing = list((b - a).items())[:5]
            extra = list((a - b).items())[:5]
            raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
    return got
