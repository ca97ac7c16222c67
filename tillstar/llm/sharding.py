"""Split a corpus into shards that each hold the same mixture of sources.

Rows are shuffled inside their source by a seeded hash, and a row's rank over its source's size gives
its fractional rank. Each source starts at its own random point of the first step, so sources of few rows spread as
well. Sorted by that rank, the sources interleave in proportion all the way, so cutting
the order into equal stretches gives every shard the corpus's mixture. Ranks are counted in
parallel: hash ranges hold about the square root of the rows each, and every range adds the size of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import stage

LEAST_RANGE = 256


def _ranked(rows: DataFrame, group: list[str], position: Column, ranges: int, order: list[str], name: str) -> DataFrame:
    """Add the row's number, from 0, inside `group` by `order`, and the group's rows as `of`.

    `position`, from 0 to 1, must rise with that order.
    """
    rows = rows.withColumn("_range", F.least(F.floor(position * ranges), F.lit(ranges - 1)))
    sizes = rows.groupBy(*group, "_range").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_range", F.sum("_size").over(whole).alias("of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return rows.withColumn("_inside", inside).join(sizes, [*group, "_range"]).withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_before", "_inside", "_range")


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """doc_id, size, text_crc32, source, shard and slot; counts of shards differ by one at most.

    The size is the text's UTF-8 bytes plus 8. A null text counts as empty and null sources are a
    source of their own. Repeated rows are placed each, one after another. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(docs.select(
        F.col("doc_id").cast("bigint"), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text_crc32").alias("draw")), "shard-rows")
    total = rows.count()
    ranges = max(1, round(total / max(LEAST_RANGE, total ** 0.5)))
    place = F.col("draw") / 2.0**64 + 0.5
    rows = _ranked(rows, ["source"], place, ranges, ["draw", "doc_id"], "rank")
    start = F.xxhash64(F.lit(seed), "source") / 2.0**64 + 0.5
    rows = rows.withColumn("fraction", (F.col("rank") + start) / F.col("of")).drop("of").withColumn("all", F.lit(0))
    rows = _ranked(rows, ["all"], F.col("fraction"), ranges, ["fraction", "source", "rank"], "at")
    return rows.withColumn("shard", F.expr(f"cast(at * {shards} div {max(1, total)} as int)")).select(
        "doc_id", "size", "text_crc32", F.expr("nullif(substr(source, 2), '')").alias("source"), "shard",
        F.expr(f"at - (shard * cast({total} as bigint) + {shards - 1}) div {shards}").alias("slot"))


def shard_report(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's place when the corpus is cut into shards of equal row counts."""
    return interleaved_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
