"""Feed tables: raw CSV feeds already bound by position to the operational schemas.

Each feed is one Parquet table named `<feed>.parquet` under a root folder, with
the operational columns plus `feed_file`, the CSV file a row came from.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("store_feed", "staff_feed", "shopper_feed", "product_feed", "txn_feed", "csv_drops")


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(root, name))


class Feeds:
    """Lazily read feed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.root, name)
        return self._frames[name]

    @cached_property
    def store_feed(self) -> DataFrame:
        return self.table("store_feed")

    @cached_property
    def staff_feed(self) -> DataFrame:
        return self.table("staff_feed")

    @cached_property
    def shopper_feed(self) -> DataFrame:
        return self.table("shopper_feed")

    @cached_property
    def product_feed(self) -> DataFrame:
        return self.table("product_feed")

    @cached_property
    def txn_feed(self) -> DataFrame:
        return self.table("txn_feed")

    @cached_property
    def csv_drops(self) -> DataFrame:
        return self.table("csv_drops")
