"""Load CSV drop folders into per-folder operational tables, all tables of a folder or none.

Each table is written once for all loaded folders, partitioned by
`drop_folder`, so every folder gets its own tables. Only keys not yet stored
for that folder are appended, so replaying a loaded folder inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.merge import insert_if_absent
from tillstar.plans.csv_load import load_plan, table_records
from tillstar.sources import csv_text
from tillstar.sinks.store import path_exists
from tillstar.tables import LOAD_ORDER, OPERATIONAL


def load_drops(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load every drop folder in `files` (file_name, body); returns the per-folder summary, staged."""
    base = root.rstrip("/")
    # Parse once: the file listing and the parsed records are written to the run's staging
    # folder, and the checks, the summary and every table are computed from that copy.
    listing = csv_text.drop_files(files)
    listing.write.mode("overwrite").parquet(f"{base}/_staging/listing")
    listing = spark.read.parquet(f"{base}/_staging/listing")
    table_records(files, listing).write.mode("overwrite").parquet(f"{base}/_staging/records")
    recs = spark.read.parquet(f"{base}/_staging/records")
    summary, rows = load_plan(files, listing, recs)
    summary.write.mode("overwrite").parquet(f"{base}/_runs/summary")
    for table in LOAD_ORDER:
        spec = OPERATIONAL[table]
        path = f"{base}/operational/{table}"
        new = rows[table]
        if path_exists(spark, path):
            new = insert_if_absent(new, stored_table(spark, root, table), ["drop_folder", *spec.key])
        new.write.mode("append").partitionBy("drop_folder").parquet(path)
    return spark.read.parquet(f"{base}/_runs/summary")


def stored_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One operational table of every loaded folder (drop_folder first)."""
    schema = "drop_folder string, " + OPERATIONAL[table].ddl()
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/operational/{table}")
