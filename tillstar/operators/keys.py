"""Gap-free surrogate keys without a single-task global sort.

`row_number()` over an unpartitioned window pulls every row into one task.
Instead rows are cut into contiguous ranges of the ordering column (bounds
from `percentile_approx`), numbered within each range in parallel, and
offset by the sizes of the earlier ranges. The numbering equals the global
rank whatever the bounds are, so it does not depend on partitioning; the
bounds only balance the work. The per-range counts are one row per range
(a fixed, small number), the only thing joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dedupe import survivor_order


def _range_bounds(df: DataFrame, column: str, n_ranges: int) -> list:
    if n_ranges <= 1:
        return []
    qs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(F.col(column), qs, 10000).alias("b")).first()
    bounds = row["b"] if row is not None and row["b"] is not None else []
    return sorted(set(bounds))


def _range_of(column: str, bounds: list):
    """Number of the range, between ascending bounds, that a value lies in; nulls sort last."""
    if not bounds:
        return F.lit(0)
    number = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(column)))
    return F.when(F.col(column).isNull(), F.lit(len(bounds))).otherwise(number).cast("int")


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """The exact values of `column` (no nulls) at the given ranks, 1 being the smallest, without a global sort.

    Equal values are counted first, so a value that most rows share is one row of the sort.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    bounds = _range_bounds(df, column, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = counts.withColumn("_range", _range_of(column, bounds))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("_rows").alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = ranged.withColumn("_upto", F.sum("_rows").over(inside)).join(F.broadcast(offsets), "_range")
    last = F.col("_offset") + F.col("_upto")
    hits = F.filter(F.array(*[F.lit(r) for r in ranks]), lambda r: (r <= last) & (r > last - F.col("_rows")))
    found = {r["rank"]: r["value"] for r in upto.select(F.col(column).alias("value"), F.explode(hits).alias("rank")).collect()}
    return [found[r] for r in ranks]


def assign_sequential_keys(df: DataFrame, order: Sequence[str], key_name: str,
                           start_after: int = 0, n_ranges: int | None = None) -> DataFrame:
    """Add `key_name` = start_after + 1, 2, 3 ... in `order` (asc, nulls last), with no gaps.

    `order` must be a total order on the rows (its first column numeric or a
    date). `start_after` is the largest key already stored (0 when none).
    """
    spark = df.sparkSession
    first = order[0]
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(df, first, n_ranges)
    ranged = df.withColumn("_range", _range_of(first, bounds))

    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])

    w = Window.partitionBy("_range").orderBy(*survivor_order(order))
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    numbered = numbered.join(F.broadcast(offsets), "_range")

    base = F.lit(int(start_after)).cast("bigint")
    out = numbered.withColumn(key_name, (base + F.col("_offset") + F.col("_rn")).cast("bigint"))
    return out.drop("_range", "_rn", "_offset")


def largest_key(table: DataFrame | None, key_name: str) -> int:
    """The largest stored key, 0 for an empty or missing table (one scalar to the driver)."""
    if table is None:
        return 0
    v = table.agg(F.max(key_name)).first()[0]
    return int(v) if v is not None else 0
