"""The operational and star tables by name, in any session that knows the warehouse's location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.feed_load import load_tables, operational_store
from tillstar.jobs.warehouse_load import WAREHOUSE_ORDER, append_to_star, load_calendar, warehouse_store
from tillstar.plans import extract, star
from tillstar.sources.feeds import Feeds


def open_tables(spark: SparkSession, location: str) -> list[str]:
    """Make the stored tables at `location` known to the session's SQL; returns their names."""
    names = []
    for store in (operational_store(spark, location), warehouse_store(spark, location)):
        store.register_views()
        names += [name for name in store.specs if store.exists(name)]
    return names


def fill_tables(spark: SparkSession, feeds: Feeds, location: str) -> None:
    """Create all tables at `location` that don't exist yet and load them from the feeds.

    Rows that a table already holds stay, so the job can be repeated.
    """
    store, warehouse = operational_store(spark, location), warehouse_store(spark, location)
    store.create_all()
    warehouse.create_all()
    load_tables(store, feeds)
    load_calendar(spark, warehouse)
    for source, target in WAREHOUSE_ORDER:
        rows = store.read(source)
        rows = extract.extract_transactions(rows) if source == "transactions" else rows
        append_to_star(warehouse, target, star.transform_for(target)(rows), mode="skip_existing")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """table_name, columns, types and row_count of tables that the session finds by name."""
    rows = []
    for name in names:
        table = spark.table(name)
        columns, types = zip(*table.dtypes)
        rows.append((name, list(columns), list(types), table.agg(F.count(F.lit(1))).first()[0]))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, types array<string>, row_count bigint")
