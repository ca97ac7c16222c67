"""The whole warehouse derived lazily from the feeds, with no writes.

Reports and checks build on these frames; jobs write the same frames to the
lake and the warehouse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import extract, star
from tillstar.plans.operational import OperationalModel
from tillstar.sources.feeds import Feeds


class RetailModel:
    def __init__(self, spark: SparkSession, feeds_root: str):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_root)
        self.ops = OperationalModel(self.feeds)

    def operational(self) -> dict[str, DataFrame]:
        return {name: self.ops.plan(name).accepted
                for name in ("customers", "stores", "employees", "products", "transactions")}

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return extract.extract_transactions(self.ops.transactions)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.raw_transactions)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return star.dim_stores(self.ops.stores)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.ops.products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.ops.customers)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return star.dim_employees(self.ops.employees)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @cached_property
    def fact_sales_margin(self) -> DataFrame:
        return star.fact_sales_margin(self.fact_sales, self.dim_products)
