"""Quality reports over the feeds and the operational load plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import file_date, too_long
from tillstar.operators import checks
from tillstar.plans.operational import OperationalModel
from tillstar.sources.feeds import Feeds
from tillstar.tables import LOAD_ORDER, OPERATIONAL, STORES, EMPLOYEES, CUSTOMERS, PRODUCTS, TRANSACTIONS

FEED_SPECS = [("store_feed", STORES), ("staff_feed", EMPLOYEES), ("shopper_feed", CUSTOMERS),
              ("product_feed", PRODUCTS), ("txn_feed", TRANSACTIONS)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(feeds: Feeds) -> DataFrame:
    return _union([checks.null_counts(feeds.table(f), f, spec.not_null) for f, spec in FEED_SPECS])


def check_lengths(feeds: Feeds) -> DataFrame:
    return _union([checks.length_counts(feeds.table(f), f, spec.lengths) for f, spec in FEED_SPECS])


def check_primary_key(feeds: Feeds) -> DataFrame:
    return _union([checks.repeated_keys(feeds.table(f), f, spec.key) for f, spec in FEED_SPECS])


def check_foreign_keys(feeds: Feeds) -> DataFrame:
    frames = []
    for f, spec in FEED_SPECS:
        for column, parent in spec.references.items():
            pspec = OPERATIONAL[parent]
            parent_keys = feeds.table(pspec.feed).select(pspec.key[0])
            frames.append(checks.missing_references(feeds.table(f), f, column, parent_keys))
    return _union(frames)


def feed_quality_by_file(feeds: Feeds) -> DataFrame:
    """Profile of each sales-line feed file."""
    spec = TRANSACTIONS
    txn = feeds.txn_feed
    key = list(spec.key)

    # Exact repeats: rows minus distinct rows within the file. Key repeats: all rows of a key in a later file, all but one
    # in its first file. Both come from the distinct rows of each key and file.
    distinct = txn.groupBy(*txn.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key_file = distinct.groupBy(*key, "feed_file").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
    w = Window.partitionBy(*key).orderBy("feed_file")
    per_key_file = per_key_file.withColumn(
        "_rep", F.when(F.row_number().over(w) == 1, F.col("_n") - 1).otherwise(F.col("_n")))
    repeats = per_key_file.groupBy("feed_file").agg(F.sum("_distinct").alias("distinct_rows"), F.sum("_rep").cast("bigint").alias("key_repeats"))

    # Row-level flags: null keys, over-long text, unknown references, late rows.
    rows = txn
    ref_flags = []
    for i, (column, parent) in enumerate(spec.references.items()):
        pspec = OPERATIONAL[parent]
        flag = f"_known_{i}"
        known = feeds.table(pspec.feed).select(F.col(pspec.key[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(known, column, "left")
        ref_flags.append(F.col(column).isNotNull() & F.col(flag).isNull())
    unknown = reduce(lambda a, b: a | b, ref_flags)
    long_any = reduce(lambda a, b: a | b, [too_long(c, n) for c, n in spec.lengths.items()])
    null_key = F.col("invoice_id").isNull() | F.col("line").isNull()
    late = F.coalesce(F.to_date("transaction_time") < file_date("feed_file"), F.lit(False))
    flags = rows.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_key).alias("null_keys"),
        F.count_if(long_any).alias("too_long"),
        F.count_if(unknown).alias("unknown_refs"),
        F.count_if(late).alias("late_rows"))

    out = flags.join(repeats, "feed_file")
    return out.select("feed_file", "rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                      "key_repeats", "null_keys", "too_long", "unknown_refs", "late_rows")


def inserted_rows_by_file(ops: OperationalModel) -> DataFrame:
    """Per (table, feed file): feed rows in the file and rows written from it into an empty table."""
    frames = []
    for name in LOAD_ORDER:
        plan = ops.plan(name)
        feed = ops.feeds.table(plan.spec.feed)
        rows_in = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows_in"))
        inserted = plan.survivors.groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows_inserted"))
        frames.append(rows_in.join(inserted, "feed_file", "left").select(
            F.lit(name).alias("table_name"), "feed_file", "rows_in",
            F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted")))
    return _union(frames)


def violations(outcomes: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rule, column_name, violations) over the rejected rows of one table's load."""
    broken = outcomes.where("is_rejected").select(F.explode(F.split("reason", ";")).alias("reason"))
    parts = F.split("reason", ":")
    return (broken.groupBy(F.lit(table_name).alias("table_name"), parts[0].alias("rule"), parts[1].alias("column_name"))
            .agg(F.count(F.lit(1)).alias("violations")))
