"""tillstar: a Spark-native retail sales warehouse.

Raw feeds of stores, employees, customers, products and sales lines are
validated, deduplicated and loaded into keyed operational tables, extracted
into a date-partitioned Parquet lake, and shaped into a star schema (store,
product, customer, employee and calendar dimensions around a sales fact)
that can be queried with Spark SQL. Every step is a DataFrame plan.
"""

__all__ = ["tables"]
