"""Keyed merges: insert-if-absent, key checks, upserts and type-2 history.

All are joins on the business key (shuffled on the key, or broadcast when the
planner measures one side small), with windows partitioned by the key, so
each key's versions are resolved in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dedupe import survivor_order
from tillstar.operators.keys import assign_sequential_keys


def insert_if_absent(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of `batch` whose key is not stored yet (existing rows are never updated)."""
    return batch.join(stored.select(*key), list(key), "left_anti")


# Keys that go into the scan of the stored rows one by one; a batch with more is likely to touch every file anyway.
LISTED_KEYS = 1_000
# Spark hands a longer list of values to Parquet as a range only.
VALUES_PER_LIST = 10


def near_keys(stored: DataFrame, batch: DataFrame, column: str, listed: int = LISTED_KEYS) -> DataFrame:
    """The stored rows that may share a `column` value with `batch`, which should be a stored copy.

    For a batch of at most `listed` values these are the rows with one of them: the scan passes over files, and
    parts of files, whose value range or Bloom filter rules all of them out. For a larger one they are the rows between its smallest
    and greatest value.
    """
    values = [r[0] for r in batch.where(F.col(column).isNotNull()).select(column).distinct().limit(listed + 1).collect()]
    if len(values) <= listed:
        values.sort()
        lists = [F.col(column).isin(values[at:at + VALUES_PER_LIST]) for at in range(0, len(values), VALUES_PER_LIST)]
        return stored.where(reduce(or_, lists, F.lit(False)))
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return stored.where(F.col(column).between(F.lit(low), F.lit(high)))


def key_violations(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """(key..., problem) for keys that are null, repeated in the batch or already stored."""
    null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    nulls = batch.where(null_key).select(*key).distinct().withColumn("problem", F.lit("null_key"))
    dups = (batch.where(~null_key).groupBy(*key).count().where(F.col("count") > 1)
            .select(*key).withColumn("problem", F.lit("repeated_in_batch")))
    clashes = (batch.where(~null_key).select(*key).distinct()
               .join(stored.select(*key), list(key), "left_semi")
               .withColumn("problem", F.lit("already_stored")))
    return nulls.unionByName(dups).unionByName(clashes)


def latest_per_key(changes: DataFrame, key: Sequence[str], version_col: str,
                   tiebreak: Sequence[str]) -> DataFrame:
    """The row of the greatest `version_col` per key (ties: first by `tiebreak`, asc nulls last)."""
    w = Window.partitionBy(*key).orderBy(F.col(version_col).desc_nulls_last(), *survivor_order(tiebreak))
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str], columns: Sequence[str],
           keep_stored: Sequence[str] = ("create_date",)) -> DataFrame:
    """Replace stored rows by their change (nulls included) and add new keys.

    `changes` holds at most one row per key, already shaped like `stored`.
    Columns in `keep_stored` keep the stored value when the key exists; a
    change to null still replaces a value, because presence is decided by a
    flag, not by null checks.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    c = changes.select(*[F.col(x).alias(f"c_{x}") for x in columns], F.lit(True).alias("_c"))
    cond = None
    for k in key:
        e = F.col(f"s_{k}") == F.col(f"c_{k}")
        cond = e if cond is None else cond & e
    j = s.join(c, cond, "full_outer")
    has_s, has_c = F.col("_s").isNotNull(), F.col("_c").isNotNull()
    out = []
    for x in columns:
        if x in key:
            out.append(F.coalesce(F.col(f"s_{x}"), F.col(f"c_{x}")).alias(x))
        elif x in keep_stored:
            out.append(F.when(has_s, F.col(f"s_{x}")).otherwise(F.col(f"c_{x}")).alias(x))
        else:
            out.append(F.when(has_c, F.col(f"c_{x}")).otherwise(F.col(f"s_{x}")).alias(x))
    return j.select(*out)


def _differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    same = None
    for x, y in zip(a, b):
        e = x.eqNullSafe(y)
        same = e if same is None else same & e
    return ~same


def type2_history(history: DataFrame, changes: DataFrame, *, key: str, tracked: Sequence[str],
                  surrogate: str, valid_from: str, valid_to: str, current_flag: str,
                  effective: str, change_order: str) -> DataFrame:
    """Apply ordered changes to a type-2 dimension.

    `history` has one current row per key (plus closed rows). `changes` has
    one row per (key, change_order) with the tracked attributes and the
    effective date. Each key's sequence (its current row, then its changes in
    order) is scanned with `lag`: a change opens a version only if a tracked
    attribute differs (nulls equal) from the one before it, which closes the
    previous version at the change's effective date. New versions get
    surrogate keys after the largest stored one, in (change_order, key) order.
    """
    current = history.where(F.col(current_flag))
    closed = history.where(~F.col(current_flag))

    seq_cur = current.select(F.col(key), *[F.col(t) for t in tracked],
                             F.lit(None).cast("string").alias("_order"),
                             F.lit(None).cast("date").alias("_eff"),
                             F.col(surrogate).alias("_sk"), F.lit(0).alias("_src"))
    seq_chg = changes.select(F.col(key), *[F.col(t) for t in tracked],
                             F.col(change_order).cast("string").alias("_order"),
                             F.col(effective).cast("date").alias("_eff"),
                             F.lit(None).cast("bigint").alias("_sk"), F.lit(1).alias("_src"))
    seq = seq_cur.unionByName(seq_chg)
    w = Window.partitionBy(key).orderBy(F.col("_src"), F.col("_order").asc_nulls_first())
    prev = [F.lag(F.col(t)).over(w) for t in tracked]
    first = F.lag(F.col("_src")).over(w).isNull()
    seq = seq.withColumn("_opens", (F.col("_src") == 0) | first | _differs([F.col(t) for t in tracked], prev))
    versions = seq.where(F.col("_opens"))
    wv = Window.partitionBy(key).orderBy(F.col("_src"), F.col("_order").asc_nulls_first())
    versions = versions.withColumn("_next_eff", F.lead("_eff").over(wv))

    # Rows that were current: closed if a later version opened.
    old = versions.where(F.col("_src") == 0).select("_sk", "_next_eff")
    kept_current = current.join(old, current[surrogate] == old["_sk"], "left").select(
        *[current[c] for c in current.columns if c not in (valid_to, current_flag)],
        F.when(F.col("_next_eff").isNotNull(), F.col("_next_eff")).otherwise(current[valid_to]).alias(valid_to),
        F.col("_next_eff").isNull().alias(current_flag))

    new = versions.where(F.col("_src") == 1)
    file_rank = (new.select("_order").distinct()
                 .withColumn("_file_rank", F.dense_rank().over(Window.orderBy("_order"))))
    new = new.join(file_rank, "_order")
    largest = history.agg(F.max(surrogate)).first()[0] or 0
    new = assign_sequential_keys(new, ["_file_rank", key], surrogate, start_after=int(largest))
    new_rows = new.select(
        F.col(surrogate), F.col(key), *[F.col(t) for t in tracked],
        F.col("_eff").alias(valid_from), F.col("_next_eff").alias(valid_to),
        F.col("_next_eff").isNull().alias(current_flag))

    cols = history.columns
    return closed.select(*cols).unionByName(kept_current.select(*cols)).unionByName(new_rows.select(*cols))
