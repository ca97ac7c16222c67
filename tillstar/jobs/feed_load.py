"""Feed loads into the operational store.

`load_table` is one keyed load: validate and deduplicate the feed, check
references against the stored parents, insert only keys not stored yet, and
quarantine the rejected rows with their reasons. Because only new keys are
inserted, a replay or a rerun after a stop inserts nothing twice.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.merge import insert_if_absent, near_keys
from tillstar.plans.operational import plan_load
from tillstar.plans.quality import violations
from tillstar.sinks.store import TableStore
from tillstar.sources.feeds import Feeds
from tillstar.tables import LOAD_ORDER, OPERATIONAL

log = logging.getLogger(__name__)


def operational_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, f"{root.rstrip('/')}/operational", OPERATIONAL)


@dataclass
class LoadReport:
    table_name: str
    rows_inserted: int
    rows_rejected: int
    store: TableStore

    @property
    def rows_total(self) -> int:
        return self.store.count(self.table_name)


def load_table(store: TableStore, feed: DataFrame, table_name: str,
               parents: Mapping[str, DataFrame] | None = None) -> LoadReport:
    """Load one feed into its keyed table; references are checked against `parents`,
    by default the parent tables as stored.

    The feed is checked and deduplicated once, into a staged copy split by outcome.
    From there the new rows are appended to the table (the anti join against
    the stored keys is planned before any file is added), and the rejected
    rows replace the table's quarantine. Row counts come from observed
    metrics of those writes, not from extra passes.
    """
    spec = OPERATIONAL[table_name]
    if parents is None:
        parents = {p: store.read(p) for p in spec.references.values()}
    outcomes = store.stage(plan_load(feed, spec, parents).outcomes, f"checked-{table_name}", ["is_rejected"])
    checked = outcomes.where("NOT is_rejected")
    new_rows = insert_if_absent(checked, near_keys(store.read(table_name), checked, spec.key[0]), spec.key)

    inserted = Observation(f"inserted_{table_name}")
    new_rows = new_rows.observe(inserted, F.count(F.lit(1)).alias("n"))
    store.append(table_name, new_rows.select(*spec.column_names))
    rejected = Observation(f"rejected_{table_name}")
    (outcomes.where("is_rejected").drop("is_rejected").observe(rejected, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(f"{store.root}/_quarantine/{table_name}"))
    return LoadReport(table_name=table_name, rows_inserted=int(inserted.get["n"]),
                      rows_rejected=int(rejected.get["n"]), store=store)


def requested_tables(names: Sequence[str]) -> list[str]:
    """Known names in load order (parents first); unknown names ignored; empty means all."""
    if not names:
        return list(LOAD_ORDER)
    unknown = [n for n in names if n not in OPERATIONAL]
    if unknown:
        log.warning("ignoring unknown table names %s", unknown)
    return [n for n in LOAD_ORDER if n in names]


def load_tables(store: TableStore, feeds: Feeds, names: Sequence[str] = ()) -> list[LoadReport]:
    """Load the requested tables in dependency order; a missing feed skips its table."""
    from tillstar.sinks.store import path_exists
    from tillstar.sources.feeds import feed_path
    reports = []
    for name in requested_tables(names):
        spec = OPERATIONAL[name]
        if not path_exists(feeds.spark, feed_path(feeds.root, spec.feed)):
            log.warning("no feed for %s; skipping", name)
            continue
        reports.append(load_table(store, feeds.table(spec.feed), name))
    return reports


def load_all_or_nothing(store: TableStore, feeds: Feeds) -> DataFrame:
    """Validate all five feeds together; write every table only if nothing breaks a rule.

    Each feed is checked and deduplicated once, into a staged copy. Row rules count every feed row; reference rules
    count the rows left after deduplication, against the parents' rows left so. The new rows of all tables are
    written first and published together, so a stop leaves every table as it was.
    Returns the violations (table_name, rule, column_name, violations), staged;
    when it is empty all five tables have been loaded, otherwise none changed.
    """
    checked: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        spec = OPERATIONAL[name]
        parents = {p: checked[p].where("NOT is_rejected OR reason LIKE 'foreign_key:%'") for p in spec.references.values()}
        checked[name] = store.stage(plan_load(feeds.table(spec.feed), spec, parents).outcomes, f"checked-{name}", ["is_rejected"])
    found = store.stage(reduce(DataFrame.unionByName, [violations(rows, name) for name, rows in checked.items()]), "violations")
    if found.isEmpty():
        folders = {}
        for name, rows in checked.items():
            key = OPERATIONAL[name].key
            new_rows = insert_if_absent(rows, near_keys(store.read(name), rows, key[0]), key)
            folders[name] = [*store.folders(name), store.write_version(name, new_rows.select(*OPERATIONAL[name].column_names))]
        store.publish(folders)
    return found


def load_empty(store: TableStore, feeds: Feeds) -> dict[str, DataFrame]:
    """Load all five feeds into a store without rows, each in one write; returns the stored tables.

    References are checked against the parents as stored. Rejected rows aren't kept.
    """
    for name in LOAD_ORDER:
        spec = OPERATIONAL[name]
        parents = {p: store.read(p) for p in spec.references.values()}
        store.append(name, plan_load(feeds.table(spec.feed), spec, parents).accepted)
    return {name: store.read(name) for name in LOAD_ORDER}


def reports_frame(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    rows = [(i + 1, r.table_name, r.rows_inserted, r.rows_total) for i, r in enumerate(reports)]
    return spark.createDataFrame(rows, "load_order int, table_name string, rows_inserted bigint, rows_total bigint")
