"""Raw zone to the star schema.

For one table and run date: read the raw folder (a missing folder skips the
table), transform it, stage the result under `processed/<table>` for that
date (replacing only that day), then append it to the star table by column
name. In the default mode a key that is null, repeated or already stored
fails the append before anything is written; in skip-existing mode rows
whose business key is stored are left out, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.keys import assign_sequential_keys, largest_key
from tillstar.operators.merge import insert_if_absent, key_violations
from tillstar.plans import extract, star
from tillstar.session import side_by_side
from tillstar.sinks.lake import day_folder, read_day, write_day, write_days
from tillstar.sinks.store import TableStore
from tillstar.tables import STAR, STAR_BUSINESS_KEYS

log = logging.getLogger(__name__)

# Star tables in load order, with the raw table each is built from.
WAREHOUSE_ORDER = (("stores", "dim_stores"), ("products", "dim_products"), ("customers", "dim_customers"),
                   ("employees", "dim_employees"), ("transactions", "fact_sales"))


class KeyClash(Exception):
    """An append would break a star table's key."""


def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, f"{root.rstrip('/')}/warehouse", STAR)


@dataclass
class TableLoad:
    table_name: str
    rows_added: int
    rows_total: int


def append_to_star(warehouse: TableStore, table: str, rows: DataFrame, mode: str = "append",
                   stored_filter=None) -> int:
    """Append by column name; returns the rows added.

    Modes: 'append' fails on a key clash before writing anything (the fact
    table has no declared key and is appended as is); 'skip_existing' leaves
    out stored business keys. The added count is an observed metric of the
    write itself. `stored_filter`, a column predicate (it may use partition
    columns), limits the stored rows the keys are compared with; use it only
    when no matching key can lie outside it.
    """
    stored = warehouse.read(table, where=stored_filter)
    bkey = list(STAR_BUSINESS_KEYS[table])
    if mode == "skip_existing":
        rows = insert_if_absent(rows, stored, bkey)
    elif mode != "append":
        raise ValueError(f"unknown mode {mode!r}")
    if table == "dim_employees":
        rows = star.with_employee_keys(rows.drop("employee_key") if "employee_key" in rows.columns else rows,
                                       largest_key(stored, "employee_key"))
    if mode == "append" and STAR[table].key:
        pkey = list(STAR[table].key) if table != "dim_employees" else bkey
        bad = key_violations(rows, stored, pkey)
        sample = [r.asDict() for r in bad.limit(5).collect()]
        if sample:
            raise KeyClash(f"{table}: key violations, nothing appended, e.g. {sample}")
    added = Observation(f"added_{table}")
    warehouse.append(table, warehouse.arranged(table, rows).observe(added, F.count(F.lit(1)).alias("n")))
    return int(added.get["n"])


def load_warehouse_table(spark: SparkSession, lake_root: str, warehouse: TableStore, source: str, target: str,
                         run_date: dt.date, load_type: str = "snapshot", mode: str = "append") -> TableLoad | None:
    raw = read_day(spark, day_folder(lake_root, source, run_date, load_type))
    if raw is None:
        return None
    transformed = star.transform_for(target)(raw)
    processed = day_folder(lake_root, target, run_date, load_type, zone="processed")
    write_day(transformed, processed)
    staged = spark.read.parquet(processed).select(*transformed.columns)
    added = append_to_star(warehouse, target, staged, mode)
    total = warehouse.count(target)
    log.info("%s: %d rows added, %d in total", target, added, total)
    return TableLoad(target, added, total)


def load_warehouse(spark: SparkSession, lake_root: str, warehouse: TableStore, run_date: dt.date,
                   load_type: str = "snapshot", mode: str = "append") -> list[TableLoad]:
    """Load the five star tables for one run date, in order; the first error stops the run
    and tables already loaded stay loaded."""
    out = []
    for source, target in WAREHOUSE_ORDER:
        r = load_warehouse_table(spark, lake_root, warehouse, source, target, run_date, load_type, mode)
        if r is not None:
            out.append(r)
    return out


def write_star_runs(store: TableStore, lake_root: str, first_date: dt.date, runs: dict[int, dict[str, str]]) -> dict[tuple[int, str], tuple[str, int]]:
    """Shape the new operational rows of several runs for the star tables of the same store, all runs at once.

    `runs` has the folder of new rows of each operational table for every run number; run 0 has `first_date`, each later one the
    next day. Operational rows never change and their keys are unique, so no other rows are read. They are staged per star table and
    run date. Returns the folder, to be published, and the rows of each run and star table. Rows that were stored before, but are not in the
    ledger of what the star tables hold, come with the first run.
    """
    if not runs:
        return {}
    def write(pair: tuple[str, str]) -> DataFrame | None:
        source, target = pair
        taken, parts = store.ledger(source), {folders[source].rsplit("/", 1)[0] for folders in runs.values() if source in folders}
        frames = [store.read_parts(source, folder, "run") for folder in parts]
        if untaken := [f for f in store.folders(source) if f not in taken]:
            frames.append(store.read_folders(source, untaken).withColumn("run", F.lit(min(runs))))
        if not frames:
            return None
        rows = reduce(DataFrame.unionByName, frames)
        rows = star.transform_for(target)(extract.extract_transactions(rows, extra=["run"]) if source == "transactions" else rows, extra=["run"])
        staged = write_days(rows.withColumn("run_date", F.date_add(F.lit(first_date), F.col("run"))).drop("run"), lake_root, target, "run_date", zone="processed")
        staged = staged.withColumn("run", F.date_diff("run_date", F.lit(first_date))).drop("run_date")
        if target == "dim_employees":
            staged = assign_sequential_keys(staged, ["run", "employee_id"], "employee_key", start_after=largest_key(store.read(target), "employee_key"))
        folder = store.write_parts(target, staged, "run")
        return store.read_parts(target, folder, "run").groupBy("run").count().select("run", F.lit(target), F.lit(folder), "count")

    counts = [found for found in side_by_side(store.spark, write, WAREHOUSE_ORDER) if found is not None]
    found = reduce(DataFrame.union, counts).collect() if counts else []
    return {(run, target): (f"{folder}/run={run}", count) for run, target, folder, count in found}


def loads_frame(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    return spark.createDataFrame([(x.table_name, x.rows_added, x.rows_total) for x in loads],
                                 "table_name string, rows_added bigint, rows_total bigint")


def append_day_facts(spark: SparkSession, lake_root: str, warehouse: TableStore, day: dt.date) -> int:
    """Shape one day's raw delta transactions as facts and append those not stored yet."""
    raw = read_day(spark, day_folder(lake_root, "transactions", day, "delta"))
    if raw is None:
        return 0
    # A day's delta holds the transactions made that day, and a stored key never changes its row,
    # so only facts of the same date can clash: the comparison reads that date's rows only.
    day_key = day.year * 10000 + day.month * 100 + day.day
    same_day = (F.col("sale_month") == F.lit(day_key // 100)) & (F.col("date_id") == F.lit(day_key))
    return append_to_star(warehouse, "fact_sales", star.fact_sales(raw), mode="skip_existing",
                          stored_filter=same_day)


def load_calendar(spark: SparkSession, warehouse: TableStore, start: dt.date = star.CALENDAR_START,
                  end: dt.date = star.CALENDAR_END) -> int:
    """Replace the calendar dimension with one row per day from start to end; returns its rows."""
    warehouse.replace("dim_date", star.dim_date(spark, start, end))
    return warehouse.count("dim_date")
