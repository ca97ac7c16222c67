"""Approximate sales statistics from mergeable sketches.

Each estimate is an aggregate whose partial state is merged after the
shuffle, so hot stores or products are summarised map-side and no group's
raw values are ever gathered in one place.

- Distinct buyers: Theta sketches (`theta_sketch_agg`), exact up to their size of 8,192 buyers
  and within a few percent beyond it.
- Quantiles: `percentile_approx` with accuracy 10,000, a rank error of at
  most 1/10,000 of the group's size.
- Frequent SKUs: a frequent-items sketch (`approx_top_k`) tracking 10,000
  items, whose count error is at most about 3.5/16,384 of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.reports import category_labels, sale_lines

THETA_LG_ENTRIES = 13
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 10_000
# Report SKUs whose estimate reaches this share of lines: halfway between the
# required 1% and the excluded 0.9%, wider than the sketch's error on each side.
TOP_SKU_SHARE = 0.0095
TOP_SKU_CANDIDATES = 200


def distinct_buyers_by_store_month(fact: DataFrame) -> DataFrame:
    s = sale_lines(fact).where(F.col("customer_id").isNotNull())
    return s.groupBy("store_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", THETA_LG_ENTRIES)).cast("double")
        .alias("buyers_estimate"),
        F.count(F.lit(1)).alias("lines"))


def line_total_quantiles_by_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    s = sale_lines(fact, with_time=False).select("product_id", "line_total")
    j = s.join(category_labels(products_dim), "product_id", "left")
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = j.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return g.select("category", "lines",
                    F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(12,2)").alias("p99"))


def frequent_skus(fact: DataFrame) -> DataFrame:
    """SKUs making up at least about 1% of sale lines, with their estimated line counts."""
    s = sale_lines(fact, with_time=False).where(F.col("sku").isNotNull())
    top = s.agg(F.count(F.lit(1)).alias("n"),
                F.expr(f"approx_top_k(sku, {TOP_SKU_CANDIDATES}, {TOP_K_TRACKED})").alias("top"))
    items = top.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * TOP_SKU_SHARE)
            .select(F.col("t.item").alias("sku"), F.col("t.count").cast("bigint").alias("lines_estimate")))
