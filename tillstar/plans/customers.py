"""Who the customers are, what they bring back, and what they may want next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components
from tillstar.plans.reports import classified, products_bought_together, sale_lines


def email_key(email: Column) -> Column:
    """The address without surrounding spaces, A to Z in lower case."""
    return F.translate(F.trim(email), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def telephone_key(telephone: Column) -> Column:
    """The digits alone, in the national form: 0 in place of +84."""
    return F.regexp_replace(F.regexp_replace(telephone, r"^\s*\+84", "0"), "[^0-9]", "")


def linked_customers(customers: DataFrame) -> DataFrame:
    """customer_id, person_id and customers: registrations that share an email or a telephone, over any chain, are one person.

    The person's id is their smallest customer_id. Each customer is linked with the first one of an address or number only,
    so a number that thousands gave makes thousands of links, not millions.
    """
    keys = F.array(F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("value")),
                   F.struct(F.lit("telephone").alias("kind"), telephone_key(F.col("telephone")).alias("value")))
    contacts = customers.select("customer_id", F.inline(keys)).where("value <> ''")
    shared = contacts.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last")
    people = connected_components(contacts.join(shared, ["kind", "value"]).select("customer_id", "first"))
    sizes = people.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("customers"))
    person = F.coalesce("component", "customer_id")
    return (customers.select("customer_id").join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", person.alias("person_id")).join(sizes.withColumnRenamed("component", "person_id"), "person_id", "left")
            .select("customer_id", "person_id", F.coalesce("customers", F.lit(1)).cast("bigint").alias("customers")))


def returns_with_sales(fact: DataFrame) -> DataFrame:
    """Every return line with the latest earlier sale of the same product to the same customer, and the days between.

    Earlier sales are searched within the month first; only the last sale of each month is carried on to later ones. So one
    customer with a large share of all sales is split by month. `fact` is read twice, so give a stored copy.
    """
    pair = ["customer_id", "product_id"]
    lines = classified(fact).where("kind IS NOT NULL").select(
        "invoice_id", "line_id", *pair, "kind", F.col("transaction_time").alias("time"), F.trunc("sale_date", "month").alias("month"))
    complete = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("time").isNotNull()
    sale = F.when(F.col("kind") == "sale", F.struct("time", "invoice_id", "line_id"))

    # All lines of one moment share the sales before it.
    moments = lines.where(complete).groupBy(*pair, "month", "time").agg(
        F.max(sale).alias("sale"), F.collect_list(F.when(F.col("kind") == "return", F.struct("invoice_id", "line_id"))).alias("returns"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_month = before.partitionBy(*pair, "month").orderBy("time")
    matched = moments.withColumn("earlier", F.max("sale").over(in_month)).where(F.size("returns") > 0)

    months = lines.where(complete).groupBy(*pair, "month").agg(F.max(sale).alias("last"))
    months = months.withColumn("carried", F.max("last").over(before.partitionBy(*pair).orderBy("month"))).drop("last")
    found = matched.join(months, [*pair, "month"]).select(*pair, "time", F.coalesce("earlier", "carried").alias("found"), F.inline("returns"))
    unknown = lines.where(~complete & (F.col("kind") == "return"))
    days = F.date_diff(F.to_date("time"), F.to_date("found.time"))
    return (found.select("invoice_id", "line_id", *pair, F.col("found.invoice_id").alias("sale_invoice_id"),
                         F.col("found.line_id").alias("sale_line_id"), days.alias("days_after"))
            .unionByName(unknown.select("invoice_id", "line_id", *pair), allowMissingColumns=True))


def recommended_products(fact: DataFrame, until: dt.date, most: int = 10) -> DataFrame:
    """customer_id, rank and product_id: for each buyer the `most` products not bought until then that they most likely buy next.

    A product scores by its number of buyers, times how much more often than chance it shares baskets with something the
    customer bought. That factor is the lower end of its range of error, so pairs seen a few times don't count. Each
    customer is offered the most popular products, as many as they bought and `most` more, so `most` of these are new to them. A
    related product counts only if it scores no less than the last of these, and if it is as near the top for the product that it
    is related to. The others can't be among the best. `fact` is read several times, so give a stored copy.
    """
    past = sale_lines(fact).where((F.col("sale_date") <= F.lit(until)) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    bought = past.select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # One row a product; places are counted among equal numbers of buyers, then added to those with more.
    sizes = buyers.groupBy("buyers").agg(F.count(F.lit(1)).alias("n"))
    ahead = sizes.select("buyers", (F.sum("n").over(Window.orderBy(F.desc("buyers"))) - F.col("n")).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("buyers").orderBy("product_id"))
    popular = buyers.join(ahead, "buyers").select("product_id", "buyers", (F.col("ahead") + place).alias("place"))

    places = bought.groupBy("customer_id").agg((F.count(F.lit(1)) + most).alias("places"))
    offered = places.select("customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("places"))).alias("place"))
    offered = offered.join(popular, "place").select("customer_id", "product_id", F.col("buyers").cast("double").alias("score"))

    pairs = products_bought_together(past).where("baskets > 9").withColumn("factor", F.expr("lift * (1 - 3 / sqrt(baskets))")).where("factor > 1")
    pairs = pairs.select(F.inline(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other"), "factor")
                                            for a, b in (("product_a", "product_b"), ("product_b", "product_a"))])))
    pairs = pairs.join(buyers.withColumnRenamed("product_id", "other"), "other").select("product_id", "other", (F.col("buyers") * F.col("factor")).alias("score"))
    pairs = pairs.withColumn("place", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("score"), "other")))
    least = places.join(popular.select(F.col("place").alias("places"), F.col("buyers").alias("least")), "places", "left")
    near = (F.col("place") <= F.col("places")) & (F.col("score") >= F.coalesce("least", F.lit(0)))
    own = bought.join(least, "customer_id").withColumnRenamed("product_id", "own_id")
    related = own.join(pairs, (F.col("own_id") == F.col("product_id")) & near).select("customer_id", F.col("other").alias("product_id"), "score")

    scored = offered.union(related).groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
    scored = scored.join(bought, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= most).select("customer_id", "rank", "product_id")
