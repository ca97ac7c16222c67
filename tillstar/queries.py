"""Named queries: each takes (spark, feeds_root) and returns a DataFrame.

`feeds_root` is the folder holding the feed tables (`txn_feed.parquet` and so
on). These are the entry points a scheduler or notebook calls; each builds on
the plans and jobs of the library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.columns import file_date
from tillstar.jobs import feed_load, named_tables, warehouse_load
from tillstar.plans import customers, extract, quality, reports, star
from tillstar.plans.model import RetailModel
from tillstar.plans.operational import dedupe_feed
from tillstar.session import run_folder, settled
from tillstar.sinks.store import TableStore
from tillstar.sources.feeds import Feeds
from tillstar.tables import STAR, TRANSACTIONS

# The extract day the daily queries report on.
EXTRACT_DAY = dt.date(2024, 7, 1)
# How long before the last sale recommendations are made.
RECOMMEND_FROM = dt.timedelta(days=28)


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_feed(Feeds(spark, root).txn_feed, TRANSACTIONS)


def extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    return RetailModel(spark, root).raw_transactions


def extract_transactions_day(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_transactions_day(RetailModel(spark, root).ops.transactions, EXTRACT_DAY)


def extract_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract.changed_row_ids(RetailModel(spark, root).operational(), EXTRACT_DAY)


def fact_sales_margin(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root).fact_sales_margin
    return m.select("invoice_id", "line_id", "product_id", "cost_amount", "profit_amount")


def sales_star_summary(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    return star.star_summary(m.fact_sales, m.dim_date, m.dim_stores, m.dim_products)


def calendar_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    per_date = m.fact_sales.groupBy("date_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return per_date.join(m.dim_date.select("date_id"), "date_id", "left_anti")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(Feeds(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_lengths(Feeds(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(Feeds(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(Feeds(spark, root))


def feed_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_by_file(Feeds(spark, root))


def inserted_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.inserted_rows_by_file(RetailModel(spark, root).ops)


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_store_sales(RetailModel(spark, root).fact_sales)


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    return reports.monthly_category_sales(m.fact_sales, m.dim_products)


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_month(RetailModel(spark, root).fact_sales)


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_purchase_summary(RetailModel(spark, root).fact_sales)


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    return reports.return_rate_by_category(m.fact_sales, m.dim_products)


def payment_mix_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_by_store_month(RetailModel(spark, root).fact_sales)


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_reconciliation(RetailModel(spark, root).ops.transactions)


def late_arrival_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_days(Feeds(spark, root).txn_feed)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_sales_profile(RetailModel(spark, root).fact_sales)


def weekend_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    return reports.weekend_weekday_sales(m.fact_sales, m.dim_date)


def customer_age_band_sales(spark: SparkSession, root: str) -> DataFrame:
    m = RetailModel(spark, root)
    return reports.customer_age_band_sales(m.fact_sales, m.dim_customers)


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_vs_returning_customers(RetailModel(spark, root).fact_sales)


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_running_revenue(reports.daily_store_sales(RetailModel(spark, root).fact_sales))


def store_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_yoy_growth(reports.daily_store_sales(RetailModel(spark, root).fact_sales))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    facts = feed_load.operational_store(spark, run_folder(spark, "baskets")).stage(RetailModel(spark, root).fact_sales, "facts")
    return reports.products_bought_together(facts)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    customers = reports.customer_purchases(RetailModel(spark, root).fact_sales)
    return reports.customer_rfm_scores(feed_load.operational_store(spark, run_folder(spark, "rfm")).stage(customers, "customers"))


def _stored_facts(spark: SparkSession, root: str, label: str) -> DataFrame:
    """What reports on customers read of the sales facts, stored."""
    facts = RetailModel(spark, root).fact_sales.select("invoice_id", "line_id", "transaction_type", "transaction_time", "customer_id", "product_id")
    return settled(facts, label)


def link_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.linked_customers(settled(RetailModel(spark, root).ops.customers.select("customer_id", "email", "telephone"), "contacts"))


def match_returns_to_sales(spark: SparkSession, root: str) -> DataFrame:
    return customers.returns_with_sales(_stored_facts(spark, root, "returns"))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buyer, from sales up to RECOMMEND_FROM before the last one, so that later sales can tell how good they are."""
    facts = _stored_facts(spark, root, "recommend")
    last = reports.sale_lines(facts).where("customer_id IS NOT NULL AND product_id IS NOT NULL").agg(F.max("sale_date")).first()[0]
    return customers.recommended_products(facts, (last or EXTRACT_DAY) - RECOMMEND_FROM)


def transform_by_target(spark: SparkSession, root: str) -> DataFrame:
    """One row per known target: its output columns and row count."""
    m = RetailModel(spark, root)
    sources = {"stores": m.ops.stores, "products": m.ops.products, "customers": m.ops.customers,
               "employees": m.ops.employees, "transactions": m.raw_transactions}
    rows = []
    for target, source in star.TRANSFORM_SOURCES.items():
        out = star.transform_for(target)(sources[source])
        rows.append(out.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(target).alias("target_name"),
            F.array(*[F.lit(c) for c in out.columns]).alias("output_columns"),
            "row_count"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# ---------------------------------------------------------------------------
# Jobs that write. Each run works in its own folder under the session's
# checkpoint folder and returns what it wrote, read back.


FULL_RUN_DATE = dt.date(2026, 1, 2)


def _load_through(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load the feeds into a fresh operational store up to `table` (parents first)."""
    from tillstar.tables import LOAD_ORDER, OPERATIONAL
    needed = {table}
    frontier = [table]
    while frontier:
        t = frontier.pop()
        for p in OPERATIONAL[t].references.values():
            if p not in needed:
                needed.add(p)
                frontier.append(p)
    store = feed_load.operational_store(spark, run_folder(spark, f"load-{table}"))
    feed_load.load_tables(store, Feeds(spark, root), [t for t in LOAD_ORDER if t in needed])
    return store.read(table)


def _stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The operational tables, loaded into a fresh store."""
    return feed_load.load_empty(feed_load.operational_store(spark, run_folder(spark, "operational")), Feeds(spark, root))


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    return _load_through(spark, root, "stores")


def load_employees(spark: SparkSession, root: str) -> DataFrame:
    return _load_through(spark, root, "employees")


def load_customers(spark: SparkSession, root: str) -> DataFrame:
    return _load_through(spark, root, "customers")


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return _load_through(spark, root, "products")


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _load_through(spark, root, "transactions")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar, from the default bounds or the first and last sale date, whichever lies further out."""
    times = Feeds(spark, root).txn_feed.select(F.to_date("transaction_time").alias("d"))
    first, last = times.agg(F.min("d"), F.max("d")).first()
    start, end = min(star.CALENDAR_START, first or star.CALENDAR_START), max(star.CALENDAR_END, last or star.CALENDAR_END)
    warehouse = TableStore(spark, run_folder(spark, "calendar"), STAR)
    return warehouse.replace("dim_date", star.dim_date(spark, start, end))


def load_feeds_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    store = feed_load.operational_store(spark, run_folder(spark, "load-all"))
    return feed_load.load_all_or_nothing(store, Feeds(spark, root))


def restart_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """A first run stopped after customers and stores; the rerun loads all five."""
    feeds = Feeds(spark, root)
    store = feed_load.operational_store(spark, run_folder(spark, "restart"))
    feed_load.load_tables(store, feeds, ["customers", "stores"])
    reports = feed_load.load_tables(store, feeds)
    rows = [(r.table_name, r.rows_inserted, r.rows_total) for r in reports]
    return spark.createDataFrame(rows, "table_name string, rows_inserted bigint, rows_total bigint")


def load_requested_tables(spark: SparkSession, root: str) -> DataFrame:
    store = feed_load.operational_store(spark, run_folder(spark, "requested"))
    reports = feed_load.load_tables(store, Feeds(spark, root), ["transactions", "nope", "customers"])
    return feed_load.reports_frame(spark, reports).select("load_order", "table_name", "rows_inserted")


def _star_table(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    wh = warehouse_load.warehouse_store(spark, run_folder(spark, table))
    wh.create(table)
    warehouse_load.append_to_star(wh, table, rows)
    return wh.read(table)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _star_table(spark, root, "fact_sales", RetailModel(spark, root).fact_sales)


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return _star_table(spark, root, "dim_stores", RetailModel(spark, root).dim_stores)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _star_table(spark, root, "dim_products", RetailModel(spark, root).dim_products)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _star_table(spark, root, "dim_customers", RetailModel(spark, root).dim_customers)


def dim_employees(spark: SparkSession, root: str) -> DataFrame:
    rows = star.dim_employees_rows(RetailModel(spark, root).ops.employees)
    return _star_table(spark, root, "dim_employees", rows)


def _changed_dimension(spark, root, table, rows, apply):
    wh = warehouse_load.warehouse_store(spark, run_folder(spark, table))
    wh.create(table)
    warehouse_load.append_to_star(wh, table, rows)
    apply(wh)
    apply(wh)   # a replay changes nothing
    return wh.read(table)


def load_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    from tillstar.jobs.csv_drop_load import load_drops
    return load_drops(spark, Feeds(spark, root).csv_drops, run_folder(spark, "csv-drops"))


def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    from tillstar.plans import estimates
    return estimates.distinct_buyers_by_store_month(RetailModel(spark, root).fact_sales)


def approx_line_total_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    from tillstar.plans import estimates
    m = RetailModel(spark, root)
    return estimates.line_total_quantiles_by_category(m.fact_sales, m.dim_products)


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    from tillstar.plans import estimates
    return estimates.frequent_skus(RetailModel(spark, root).fact_sales)


def forecast_store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    from tillstar.plans.forecast import forecast_store_daily_revenue as forecast
    daily = reports.daily_store_sales(RetailModel(spark, root).fact_sales)
    return forecast(daily.select("store_id", "sale_date", "revenue"))


def reopen_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fill all tables, then find them by name in a session that is given only their location."""
    location = run_folder(spark, "lasting")
    named_tables.fill_tables(spark, Feeds(spark, root), location)
    later = spark.newSession()
    return named_tables.describe_tables(later, named_tables.open_tables(later, location))
