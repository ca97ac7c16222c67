"""Operational rows to the star schema.

Each transform is one projection (no shuffle), except the employee dimension,
whose surrogate keys come from `assign_sequential_keys`. The calendar is
generated with `spark.range` and date arithmetic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.columns import date_key, parse_ts_text, typed_lit
from tillstar.operators.keys import assign_sequential_keys
from tillstar.tables import STAR

# Audit values the dimensions carry whatever the source says.
DEFAULT_START_DATE = dt.date(2023, 1, 1)
# Default calendar bounds, inclusive.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def dim_stores(stores: DataFrame, create_date: dt.date = DEFAULT_START_DATE,
               extra: Sequence[str] = ()) -> DataFrame:
    return stores.select(
        *extra, "store_id", "store_name", "city", "country", "zip_code", "latitude", "longitude",
        typed_lit(create_date, "date").alias("create_date"),
        typed_lit(None, "date").alias("update_date"),
        typed_lit(True, "boolean").alias("is_active"))


def dim_products(products: DataFrame, create_date: dt.date = DEFAULT_START_DATE,
                 extra: Sequence[str] = ()) -> DataFrame:
    return products.select(
        *extra, "product_id", "category", "sub_category",
        F.col("description_en").alias("description"),
        F.col("production_cost").alias("base_cost"),
        F.col("sizes").alias("size"),
        "color",
        typed_lit(create_date, "date").alias("create_date"),
        typed_lit(None, "date").alias("update_date"),
        typed_lit(True, "boolean").alias("is_active"))


def dim_customers(customers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Customer attributes unchanged; the transform supplies no audit dates."""
    return customers.select(
        *extra, "customer_id", "name", "email", "telephone", "city", "country", "gender", "date_of_birth",
        typed_lit(None, "date").alias("create_date"),
        typed_lit(None, "date").alias("update_date"))


def dim_employees_rows(employees: DataFrame, start_date: dt.date = DEFAULT_START_DATE,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Employee dimension rows without the surrogate key (the key comes at append)."""
    return employees.select(
        *extra, "employee_id", "name", "position", "store_id",
        typed_lit(start_date, "date").alias("start_date"),
        typed_lit(None, "date").alias("end_date"),
        typed_lit(True, "boolean").alias("is_current"))


def with_employee_keys(rows: DataFrame, largest_stored_key: int = 0) -> DataFrame:
    """Number employee rows after the largest stored key, in ascending employee_id order."""
    keyed = assign_sequential_keys(rows, ["employee_id"], "employee_key", start_after=largest_stored_key)
    return keyed.select(*STAR["dim_employees"].column_names)


def dim_employees(employees: DataFrame, largest_stored_key: int = 0,
                  start_date: dt.date = DEFAULT_START_DATE) -> DataFrame:
    return with_employee_keys(dim_employees_rows(employees, start_date), largest_stored_key)


def fact_sales(raw_transactions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw transaction extract rows to sales facts: one row out per row in.

    The text sale time is parsed back (bad text raises), date_id derived,
    line renamed line_id, cost and profit zero, invoice_total dropped.
    """
    ts = parse_ts_text("date")
    zero = typed_lit(0, "decimal(12,2)")
    return raw_transactions.select(
        *extra, "invoice_id", "transaction_type", "payment_method", "sku", "color", "size", "quantity",
        "unit_price", "discount", "line_total",
        zero.alias("cost_amount"), zero.alias("profit_amount"),
        ts.alias("transaction_time"),
        F.col("line").alias("line_id"),
        date_key(ts).alias("date_id"),
        "customer_id", "store_id", "product_id", "employee_id")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive; none when end is before start."""
    n_days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(d.alias("full_date"))
    fd = F.col("full_date")
    return days.select(
        date_key(fd).alias("date_id"),
        fd,
        F.dayofmonth(fd).alias("day"),
        F.month(fd).alias("month"),
        F.year(fd).alias("year"),
        F.quarter(fd).alias("quarter"),
        F.dayofweek(fd).alias("day_of_week"),   # 1 = Sunday ... 7 = Saturday
        F.date_format(fd, "EEEE").alias("day_name"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.dayofweek(fd).isin(1, 7).alias("is_weekend"))


def fact_sales_margin(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Cost = base_cost * quantity of the fact's product; profit = line_total - cost.

    An unknown product, or a null cost or quantity, gives null for both.
    The product side is one narrow row per product.
    """
    costs = products_dim.select("product_id", "base_cost")
    joined = fact.join(costs, "product_id", "left")
    cost = (F.col("base_cost") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(12,2)")
    return joined.select(
        *[F.col(c) for c in fact.columns if c not in ("cost_amount", "profit_amount")],
        cost.alias("cost_amount"),
        (F.col("line_total") - cost).cast("decimal(12,2)").alias("profit_amount"),
    ).select(*fact.columns)


# Target name -> transform of the matching operational rows. Names are exact.
TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_stores": dim_stores,
    "dim_products": dim_products,
    "dim_customers": dim_customers,
    "dim_employees": dim_employees_rows,
    "fact_sales": fact_sales,
}

# The operational (raw-zone) table each target is built from.
TRANSFORM_SOURCES = {
    "dim_stores": "stores",
    "dim_products": "products",
    "dim_customers": "customers",
    "dim_employees": "employees",
    "fact_sales": "transactions",
}


def transform_for(target: str) -> Callable[[DataFrame], DataFrame]:
    """The warehouse transform for a target table; any other name is a ValueError."""
    if target not in TRANSFORMS:
        raise ValueError(f"no transform for target table {target!r}")
    return TRANSFORMS[target]


def star_summary(fact: DataFrame, dates: DataFrame, stores_dim: DataFrame,
                 products_dim: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit by year, quarter, store country and product category.

    Facts count only when their date, store and product all join. Cost is
    base_cost * quantity per line and profit is line_total - cost, as in
    `fact_sales_margin`; since base_cost is one value per product, both sums
    factor through per-(date, store, product) totals:
    sum(cost) = base_cost * sum(quantity) and
    sum(profit) = sum(line_total where quantity is known) - base_cost * sum(quantity where line_total is known).
    So facts are aggregated first and only one row per (date, store, product)
    meets the dimensions; no fact line is ever joined.
    """
    q, t = F.col("quantity"), F.col("line_total")
    both = q.isNotNull() & t.isNotNull()
    pre = fact.groupBy("date_id", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).alias("units"),
        F.sum(t).alias("revenue"),
        F.sum(F.when(both, t)).alias("_profit_total"),
        F.sum(F.when(both, q)).alias("_profit_units"))
    j = (pre.join(dates.select("date_id", "year", "quarter"), "date_id")
         .join(stores_dim.select("store_id", "country"), "store_id")
         .join(products_dim.select("product_id", "category", "base_cost"), "product_id"))
    cost = (F.col("base_cost") * F.col("units").cast("decimal(20,0)"))
    profit = F.col("_profit_total") - F.col("base_cost") * F.col("_profit_units").cast("decimal(20,0)")
    return j.groupBy("year", "quarter", "country", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum(cost).cast("decimal(22,2)").alias("cost"),
        F.sum(profit).cast("decimal(22,2)").alias("profit"))
