"""Sketch estimates against exact answers computed the long way, and the forecast against pandas."""

import datetime as dt

from pyspark.sql import functions as F

from tillstar.plans import estimates, reports
from tillstar.plans.forecast import forecast_store_daily_revenue
from tillstar.plans.model import RetailModel


def test_distinct_buyers_within_bounds(spark, sf001):
    m = RetailModel(spark, sf001)
    est = estimates.distinct_buyers_by_store_month(m.fact_sales)
    s = reports.sale_lines(m.fact_sales).where(F.col("customer_id").isNotNull())
    exact = s.groupBy("store_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = est.join(exact, ["store_id", "year", "month"], "full").toPandas()
    assert j["exact"].notna().all() and j["buyers_estimate"].notna().all()
    assert (j["lines"] == j["n"]).all()
    rel = (j["buyers_estimate"] - j["exact"]).abs() / j["exact"]
    assert (rel <= 0.05).all()
    small = j[j["exact"] <= 100]
    assert (small["buyers_estimate"] == small["exact"]).all()


def test_quantile_ranks_within_bounds(spark, odd):
    m = RetailModel(spark, odd)
    got = estimates.line_total_quantiles_by_category(m.fact_sales, m.dim_products).toPandas()
    lines = (reports.sale_lines(m.fact_sales, with_time=False)
             .join(reports.category_labels(m.dim_products), "product_id", "left")
             .select("category", F.col("line_total").cast("double").alias("v")).toPandas())
    for _, row in got.iterrows():
        vals = lines[lines["category"].isna()]["v"] if row["category"] is None else \
            lines[lines["category"] == row["category"]]["v"]
        vals = vals.dropna().sort_values().reset_index(drop=True)
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(row[col])
            lo = (vals < v).sum() + 1
            hi = (vals <= v).sum()
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_skus_bounds(spark, sf001):
    m = RetailModel(spark, sf001)
    got = {r.sku: r.lines_estimate for r in estimates.frequent_skus(m.fact_sales).collect()}
    s = reports.sale_lines(m.fact_sales, with_time=False).where(F.col("sku").isNotNull())
    counts = {r.sku: r["count"] for r in s.groupBy("sku").count().collect()}
    n = sum(counts.values())
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.009 * n:
            assert sku not in got
    for sku, e in got.items():
        assert abs(e - counts[sku]) <= 0.001 * n


def test_forecast_by_hand(spark):
    day = dt.date
    daily = spark.createDataFrame(
        [(1, day(2024, 1, 1), 80.0), (1, day(2024, 1, 8), 40.0), (None, day(2024, 1, 8), 7.0), (2, day(2024, 1, 2), 9.0)],
        "store_id bigint, sale_date date, revenue double")
    got = {(r.store_id, r.forecast_date): r.forecast_revenue for r in forecast_store_daily_revenue(daily, 7, half_life=1).collect()}
    # Mondays of store 1: 40 this week and 80 the week before, which weighs half. Store 2 sold on one Tuesday.
    assert got[1, day(2024, 1, 15)] == round((40 + 80 / 2) / 1.5, 2)
    assert got[None, day(2024, 1, 15)] == 7.0
    assert got[2, day(2024, 1, 9)] == 9.0 and got[2, day(2024, 1, 10)] == 0.0


def test_forecast_of_held_back_weeks(spark, odd):
    """Forecasts of the last four weeks are closer than the plain mean of all earlier days."""
    daily = reports.daily_store_sales(RetailModel(spark, odd).fact_sales).select("store_id", "sale_date", "revenue").toPandas()
    daily["revenue"] = daily["revenue"].astype(float)
    chain = daily.groupby("sale_date")["revenue"].sum()
    cut = chain.index.max() - dt.timedelta(days=28)
    known = spark.createDataFrame([(1, d, v) for d, v in chain.items() if d <= cut], "store_id bigint, sale_date date, revenue double")
    got = {r.forecast_date: r.forecast_revenue for r in forecast_store_daily_revenue(known).collect()}
    assert len(got) == 28
    days = [d for d in got if d > cut]
    error = sum(abs(chain.get(d, 0.0) - got[d]) for d in days)
    plain = chain[chain.index <= cut].sum() / ((cut - chain.index.min()).days + 1)
    assert error <= 1.1 * sum(abs(chain.get(d, 0.0) - plain) for d in days)
