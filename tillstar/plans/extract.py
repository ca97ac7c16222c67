"""Operational tables to raw-zone extracts.

A full extract takes every row; a daily extract takes master rows whose
update date equals the day and transactions made on that day. Filters are
plain column predicates, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import ts_text
from tillstar.tables import OPERATIONAL, TRANSACTIONS

MASTER_TABLES = ("customers", "products", "stores", "employees")


def extract_transactions(transactions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """All seventeen columns in order; the sale time becomes text `date` in its place."""
    cols = [ts_text("transaction_time").alias("date") if c == "transaction_time" else F.col(c)
            for c in TRANSACTIONS.column_names]
    return transactions.select(*extra, *cols)


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def transactions_on_day(transactions: DataFrame, day: dt.date) -> DataFrame:
    """Transactions with `day <= transaction_time < day + 1` (wall clock); null never matches."""
    start, end = day_bounds(day)
    ts = F.col("transaction_time")
    return transactions.where((ts >= F.lit(start).cast("timestamp_ntz"))
                              & (ts < F.lit(end).cast("timestamp_ntz")))


def extract_transactions_day(transactions: DataFrame, day: dt.date) -> DataFrame:
    return extract_transactions(transactions_on_day(transactions, day))


def changed_rows(table: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose update_date equals the day exactly; null never matches."""
    return table.where(F.col("update_date") == F.lit(day))


def changed_row_ids(tables: Mapping[str, DataFrame], day: dt.date) -> DataFrame:
    """(table_name, row_id, update_date) of every master row changed on the day."""
    parts = []
    for name in MASTER_TABLES:
        key = OPERATIONAL[name].key[0]
        parts.append(changed_rows(tables[name], day).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("bigint").alias("row_id"),
            F.col("update_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_extract(tables: Mapping[str, DataFrame], extra: Sequence[str] = ()) -> dict[str, DataFrame]:
    """What a full load writes for each table: masters whole, transactions shaped."""
    out = {name: tables[name] for name in MASTER_TABLES}
    out["transactions"] = extract_transactions(tables["transactions"], extra)
    return out


def daily_extract(tables: Mapping[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """What a daily load writes for each table."""
    out = {name: changed_rows(tables[name], day) for name in MASTER_TABLES}
    out["transactions"] = extract_transactions_day(tables["transactions"], day)
    return out
