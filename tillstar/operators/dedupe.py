"""Keep one whole row per key.

The survivor is the first row in a total order (`asc nulls last` on every
order column), so the result never depends on row order or partitioning.
Spark plans `row_number() == 1` as a partial WindowGroupLimit before the
shuffle and a final one after it, so each map task ships at most one row per
key: exact repeats and hot keys are collapsed before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivor_order(columns: Sequence[str]) -> list:
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  rank_col: str = "_rank") -> DataFrame:
    """One row per `key` (null key parts group together): the first by `order`."""
    part = ", ".join(f"`{k}`" for k in key)
    by = ", ".join(f"`{c}` ASC NULLS LAST" for c in order)
    rank = F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {by})")
    return df.withColumn(rank_col, rank).where(F.col(rank_col) == 1).drop(rank_col)
