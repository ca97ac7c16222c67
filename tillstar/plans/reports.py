"""Sales reports over the star schema.

All are grouped aggregations with partial (map-side) aggregation before the
shuffle; joins to dimensions use one narrow row per dimension key, and facts
are pre-aggregated on the dimension key before joining wherever the report
allows, so a hot store, product or customer never drags raw fact rows
through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import norm_key, sale_kind
from tillstar.functions.text import merged_label
from tillstar.operators.keys import values_at_ranks

MONEY = "decimal(22,2)"


def classified(fact: DataFrame) -> DataFrame:
    """Fact lines with `kind` = 'sale' / 'return' / null and `sale_date`."""
    return (fact.withColumn("kind", sale_kind("transaction_type"))
                .withColumn("sale_date", F.to_date("transaction_time")))


def sale_lines(fact: DataFrame, with_time: bool = True) -> DataFrame:
    """Sale lines; with_time drops lines with a null sale time."""
    df = classified(fact).where(F.col("kind") == "sale")
    if with_time:
        df = df.where(F.col("transaction_time").isNotNull())
    return df


def category_labels(products_dim: DataFrame) -> DataFrame:
    """(product_id, category) with spelling variants merged, one row per product."""
    return products_dim.select("product_id", merged_label("category").alias("category"))


def daily_store_sales(fact: DataFrame) -> DataFrame:
    df = classified(fact).where(F.col("transaction_time").isNotNull() & F.col("kind").isNotNull())
    is_sale = F.col("kind") == "sale"
    return df.groupBy("store_id", "sale_date").agg(
        F.count_distinct(F.when(is_sale, F.col("invoice_id"))).alias("invoices"),
        F.count(F.when(is_sale, F.lit(1))).alias("lines"),
        F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(is_sale, F.col("line_total"))), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(~is_sale, F.col("line_total"))), F.lit(0)).cast(MONEY).alias("returned"))


def monthly_category_sales(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Pre-aggregate per (year, month, product) before attaching the merged category."""
    s = sale_lines(fact)
    per_product = s.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                            "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"))
    j = per_product.join(category_labels(products_dim), "product_id", "left")
    return j.groupBy("year", "month", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def top_products_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    s = sale_lines(fact)
    rev = s.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                    "product_id").agg(F.sum("line_total").cast(MONEY).alias("revenue"))
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "product_id", "revenue")


def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    s = sale_lines(fact, with_time=False).where(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY).alias("spend"),
        F.min("transaction_time").alias("first_purchase"),
        F.max("transaction_time").alias("last_purchase"))


def return_rate_by_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    c = classified(fact).where(F.col("kind").isNotNull())
    per_product = c.groupBy("product_id").agg(
        F.count(F.when(F.col("kind") == "sale", F.lit(1))).alias("sale_lines"),
        F.count(F.when(F.col("kind") == "return", F.lit(1))).alias("return_lines"))
    j = per_product.join(category_labels(products_dim), "product_id", "left")
    g = j.groupBy("category").agg(F.sum("sale_lines").cast("bigint").alias("sale_lines"),
                                  F.sum("return_lines").cast("bigint").alias("return_lines"))
    return g.withColumn("return_rate", (F.col("return_lines") / (F.col("sale_lines") + F.col("return_lines")))
                        .cast("double"))


def payment_mix_by_store_month(fact: DataFrame) -> DataFrame:
    s = sale_lines(fact)
    return s.groupBy("store_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                     norm_key("payment_method").alias("payment_method")).agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("line_total").cast(MONEY).alias("revenue"))


def employee_sales_by_month(fact: DataFrame, employees_history: DataFrame) -> DataFrame:
    """Match each sale to the employee version valid on the sale date.

    Sales are first reduced to (employee_id, sale_date) totals, so the range
    join touches one row per employee and day, not one per line.
    """
    s = sale_lines(fact).where(F.col("employee_id").isNotNull())
    per_day = s.groupBy("employee_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    h = employees_history.select("employee_key", F.col("employee_id").alias("h_employee_id"),
                                 F.col("store_id").alias("h_store_id"), "start_date", "end_date")
    cond = ((F.col("employee_id") == F.col("h_employee_id")) & (F.col("start_date") <= F.col("sale_date"))
            & (F.col("end_date").isNull() | (F.col("end_date") > F.col("sale_date"))))
    j = per_day.join(h, cond)
    g = j.groupBy("employee_key", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                  "employee_id", "h_store_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return g.select("employee_key", "year", "month", "employee_id", F.col("h_store_id").alias("store_id"),
                    "lines", "revenue")


def invoice_reconciliation(transactions: DataFrame) -> DataFrame:
    g = transactions.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(MONEY).alias("lines_total"),
        F.min("invoice_total").alias("_min_total"),
        F.max("invoice_total").alias("_max_total"),
        F.count("invoice_total").alias("_n_total"))
    same = (F.col("_n_total") == F.col("line_count")) & (F.col("_min_total") == F.col("_max_total"))
    g = g.withColumn("invoice_total", F.when(same, F.col("_min_total")).cast("decimal(12,2)"))
    g = g.withColumn("difference", (F.col("invoice_total") - F.col("lines_total")).cast("decimal(23,2)"))
    # A null difference (no stated total, or no line totals) is not a zero difference.
    return (g.where(F.coalesce(F.col("difference") != 0, F.lit(True)))
             .select("invoice_id", "line_count", "lines_total", "invoice_total", "difference"))


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    s = sale_lines(fact)
    return s.groupBy("store_id", F.hour("transaction_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast(MONEY).alias("revenue"))


def weekend_weekday_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    s = sale_lines(fact, with_time=False).where(F.col("date_id").isNotNull())
    per_day = s.groupBy("date_id").agg(F.sum("line_total").alias("revenue"))
    j = per_day.join(dates.select("date_id", "year", "is_weekend"), "date_id")
    g = j.groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"), F.sum("revenue").cast(MONEY).alias("revenue"))
    return g.withColumn("revenue_per_day", (F.col("revenue") / F.col("days")).cast("double"))


AGE_BANDS = [(None, 18, "<18"), (18, 25, "18-24"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+")]


def age_band(age):
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNull(), F.lit("unknown")).otherwise(expr)


def age_on(birth, on):
    """Whole years from birth to `on`; a birthday reached on `on` counts."""
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return years - F.when(before_birthday, 1).otherwise(0)


def customer_age_band_sales(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Facts are reduced to (customer, sale_date) before the customer join."""
    s = sale_lines(fact)
    per_day = s.groupBy("customer_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    c = customers_dim.select("customer_id", "date_of_birth")
    j = per_day.join(c, "customer_id", "left")
    band = age_band(age_on(F.col("date_of_birth"), F.col("sale_date")))
    band = F.when(F.col("customer_id").isNull(), F.lit("unknown")).otherwise(band)
    j = j.withColumn("band", band).withColumn("year", F.year("sale_date"))
    return j.groupBy("year", "band").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    s = sale_lines(fact).where(F.col("customer_id").isNotNull())
    monthly = s.groupBy("customer_id", F.year("sale_date").alias("year"),
                        F.month("sale_date").alias("month")).agg(F.sum("line_total").alias("revenue"))
    ym = F.col("year") * 12 + F.col("month")
    first = Window.partitionBy("customer_id")
    monthly = monthly.withColumn("is_new", ym == F.min(ym).over(first))
    return monthly.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_buyers"),
        F.count(F.when(~F.col("is_new"), F.lit(1))).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0)).cast(MONEY).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0)).cast(MONEY)
        .alias("returning_revenue"))


def store_running_revenue(daily: DataFrame) -> DataFrame:
    w = (Window.partitionBy("store_id", F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_id", "sale_date", "revenue",
                        F.sum("revenue").over(w).cast(MONEY).alias("year_to_date"))


def store_yoy_growth(daily: DataFrame) -> DataFrame:
    yearly = daily.groupBy("store_id", F.year("sale_date").alias("year")).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"))
    prev = yearly.select(F.col("store_id").alias("p_store_id"), (F.col("year") + 1).alias("p_year"),
                         F.col("revenue").alias("prev_revenue"))
    # Null store ids form their own group, so they match their own previous year.
    cond = F.col("store_id").eqNullSafe(F.col("p_store_id")) & (F.col("year") == F.col("p_year"))
    j = yearly.join(prev, cond, "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)).otherwise(
        ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).cast("double"))
    return j.select("store_id", "year", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def late_arrival_days(txn_feed: DataFrame) -> DataFrame:
    from tillstar.functions.columns import file_date
    rows = (txn_feed.where(F.col("transaction_time").isNotNull())
            .select(F.to_date("transaction_time").alias("sale_date"), "feed_file",
                    file_date("feed_file").alias("arrival")))
    late = rows.where(F.col("arrival") > F.col("sale_date"))
    per_file = late.groupBy("sale_date", "feed_file").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrival").alias("arrival"))
    g = per_file.groupBy("sale_date").agg(
        F.sum("n").cast("bigint").alias("late_rows"),
        F.count(F.lit(1)).alias("late_files"))
    last = rows.groupBy("sale_date").agg(F.max("arrival").alias("last_arrival"))
    return g.join(last, "sale_date").select("sale_date", "late_rows", "late_files", "last_arrival")


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share baskets (invoices), and how much more often than chance (lift)."""
    items = sale_lines(fact, with_time=False).where(F.col("product_id").isNotNull()).select("invoice_id", "product_id").distinct()
    pairs = (items.select("invoice_id", F.col("product_id").alias("product_a"))
             .join(items.select("invoice_id", F.col("product_id").alias("product_b")), "invoice_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    alone = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = items.select(F.count_distinct("invoice_id")).scalar()
    return (pairs.join(alone.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(alone.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def customer_purchases(fact: DataFrame) -> DataFrame:
    """customer_id, last_sale, invoices and spend of every customer with dated sales."""
    s = sale_lines(fact).where(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"), F.count_distinct("invoice_id").alias("invoices"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY).alias("spend"))


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spend: one more for each fifth of all customers that does worse.

    `customers` comes from `customer_purchases`; it is read several times, so give a stored copy.
    With n customers, at least k fifths do worse exactly when the value at rank ceil(k * n / 5), from
    the worst, is worse; so four values for each score suffice, and customers with equal values score alike.
    """
    n, latest = customers.agg(F.count(F.lit(1)), F.max("last_sale")).first()
    ranks = sorted({(k * n + 4) // 5 for k in range(1, 5)}) if n else []

    def score(column: str):
        cuts = dict(zip(ranks, values_at_ranks(customers, column, ranks))) if n else {}
        steps = [F.when(F.col(column) > F.lit(cuts[(k * n + 4) // 5]), 1).otherwise(0) for k in range(1, 5) if n]
        return sum(steps, F.lit(1)).cast("int")

    return customers.select(
        "customer_id", F.date_diff(F.lit(latest).cast("date"), F.col("last_sale")).alias("recency_days"), "invoices", "spend",
        score("last_sale").alias("recency_score"), score("invoices").alias("frequency_score"), score("spend").alias("spend_score"))
