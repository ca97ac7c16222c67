"""Feed quality checks: required values, lengths, keys and references.

Each check is one aggregation over the feed. Per-column checks are computed
in a single pass (one `agg` with one expression per column) and then
unpivoted, so a feed is scanned once whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import too_long, trimmed_length


def _unpivot(row_df: DataFrame, table_name: str, names: Sequence[str], fields: Sequence[str],
             out_fields: Sequence[str]) -> DataFrame:
    """One-row frame with columns f"{field}__{name}" -> one row per name."""
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(n).alias("column_name"),
                        *[F.col(f"{f}__{n}").alias(o) for f, o in zip(fields, out_fields)])
               for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(feed: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column; zero counts included."""
    row = feed.agg(*[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in columns])
    return _unpivot(row, table_name, columns, ["n"], ["null_rows"])


def length_counts(feed: DataFrame, table_name: str, limits: Mapping[str, int]) -> DataFrame:
    """(table_name, column_name, too_long_rows, max_length) per limited column."""
    aggs = []
    for c, n in limits.items():
        aggs.append(F.count_if(too_long(c, n)).alias(f"t__{c}"))
        aggs.append(F.max(trimmed_length(c)).cast("int").alias(f"m__{c}"))
    row = feed.agg(*aggs)
    return _unpivot(row, table_name, list(limits), ["t", "m"], ["too_long_rows", "max_length"])


def key_text(key: Sequence[str]):
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.concat_ws("#", *[F.col(k).cast("string") for k in key])


def repeated_keys(feed: DataFrame, table_name: str, key: Sequence[str],
                  ignore: Sequence[str] = ("feed_file",)) -> DataFrame:
    """Keys on two or more rows: rows, and versions (distinct rows ignoring `ignore`).

    Rows are first collapsed to (key, version) counts with a partial
    aggregation, so exact repeats of a hot key never reach one task as raw rows.
    """
    rows = feed.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False)) if len(key) > 1 \
        else feed.where(F.col(key[0]).isNotNull())
    value_cols = [c for c in feed.columns if c not in ignore]
    per_version = rows.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_n"))
    g = per_version.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("rows"),
                                      F.count(F.lit(1)).alias("versions"))
    return (g.where(F.col("rows") >= 2)
             .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_text"),
                     "rows", "versions"))


def missing_references(child: DataFrame, table_name: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """(table_name, column_name, missing_id, rows) for child values absent from the parent.

    Child values are counted first (partial aggregation), so a hot reference
    is one row per map task before the anti join.
    """
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("missing_id")).distinct()
    missing = counts.join(parents, "missing_id", "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                          F.col("missing_id").cast("bigint"), "rows")
