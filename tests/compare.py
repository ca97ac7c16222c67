"""Compare a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEEDS = ("store_feed", "staff_feed", "shopper_feed", "product_feed", "txn_feed", "csv_drops")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    cols, expected = rows_of_sql(con, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        only_got = list((cg - ce).elements())[:5]
        only_exp = list((ce - cg).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_got}; "
                             f"only in SQL: {only_exp}")
