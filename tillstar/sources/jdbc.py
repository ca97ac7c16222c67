"""Operational tables read from a relational database over JDBC, in parallel.

The database must be reachable from every executor (a server, not an
embedded single-process database). Reads are split into `num_partitions`
range queries on a numeric, date or timestamp column; the extract shaping
then runs in Spark, so it does not depend on the database's SQL dialect.
Declared column types are kept: decimals stay exact and nullable integers
stay integers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.extract import extract_transactions
from tillstar.tables import OPERATIONAL


def read_table(spark: SparkSession, url: str, table_or_query: str, *,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10_000,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a table, or of a query given as `(SELECT ...) alias`, read in parallel ranges."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table_or_query)
              .option("fetchsize", fetch_size)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions or 1))
    return reader.load()


def extract_transactions_from_database(spark: SparkSession, url: str, table: str = "transactions", **kw) -> DataFrame:
    """The raw-zone transaction extract, read from the database and shaped in Spark."""
    df = read_table(spark, url, table, **kw)
    spec = OPERATIONAL["transactions"]
    typed = df.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in spec.columns])
    return extract_transactions(typed)
