"""Feed rows to keyed operational tables.

For one table the plan is, in this order:

1. Conform: keep the table's columns in order plus `feed_file`; a text value
   that fits its length limit only once trailing spaces go is stored without them.
2. Row rules: a row with a null key or required column, or an over-long text
   value, is rejected with its reasons. These rules see every feed row,
   including rows that deduplication would drop.
3. Deduplicate: one row per key, the first by file name and then by every other
   column (`asc nulls last`), so an earlier file beats a later one.
4. References: a surviving row whose non-null reference is not a key of its
   parent table is rejected, not replaced by another version.

The result is lazy; jobs in `tillstar.jobs.feed_load` write it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dedupe import first_per_key
from tillstar.sources.feeds import Feeds
from tillstar.tables import FEED_FILE, LOAD_ORDER, OPERATIONAL, TableSpec


def _q(name: str) -> str:
    return f"`{name}`"


def conform(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Table columns in declared order (cast to declared types) plus feed_file.

    Built as one SQL projection, so the plan is assembled in a single call
    however many columns the table has.
    """
    exprs = []
    for name, typ in spec.columns:
        c = f"CAST({_q(name)} AS {typ})"
        if name in spec.lengths:
            n = spec.lengths[name]
            c = f"CASE WHEN length({c}) > {n} THEN rtrim({c}) ELSE {c} END"
        exprs.append(f"{c} AS {_q(name)}")
    return feed.selectExpr(*exprs, _q(FEED_FILE))


def rule_reasons(spec: TableSpec) -> Column:
    """Array of broken row rules, e.g. ['not_null:name', 'too_long:city']; empty if none."""
    checks = [f"CASE WHEN {_q(c)} IS NULL THEN 'not_null:{c}' END" for c in spec.not_null]
    checks += [f"CASE WHEN coalesce(length(rtrim({_q(c)})) > {n}, false) THEN 'too_long:{c}' END"
               for c, n in spec.lengths.items()]
    if not checks:
        return F.expr("CAST(array() AS array<string>)")
    return F.expr(f"filter(array({', '.join(checks)}), r -> r IS NOT NULL)")


def reference_flags(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Flag rows whose non-null reference is not a parent key; return rows and the reasons array.

    Parent keys are unique, so each join keeps the number of rows. Spark broadcasts the keys of a small parent; for a
    large one it shuffles by reference and splits the partitions of frequent values, such as the walk-in customer.
    """
    reasons = []
    for i, (column, parent_name) in enumerate(spec.references.items()):
        flag = f"_has_parent_{i}"
        keys = parents[parent_name].select(F.col(OPERATIONAL[parent_name].key[0]).alias(column), F.lit(True).alias(flag))
        rows = rows.join(keys, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{column}")))
    if not reasons:
        return rows, F.array().cast("array<string>")
    return rows, F.filter(F.array(*reasons), lambda x: x.isNotNull())


class LoadPlan:
    """The lazily built frames of one table's load.

    Only what a caller asks for is built: the stored rows need the rule
    filter, the deduplication and the reference joins. A caller that wants
    the rejected rows as well writes `outcomes` once and splits them.
    """

    def __init__(self, feed: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]):
        self.spec = spec
        self._feed = feed
        self._parents = parents

    @cached_property
    def _rows(self) -> DataFrame:
        return conform(self._feed, self.spec).withColumn("_reasons", rule_reasons(self.spec))

    @cached_property
    def key_survivors(self) -> DataFrame:
        """One row per key of those that pass the row rules, before any reference check."""
        passing = self._rows.where(F.size("_reasons") == 0).drop("_reasons")
        return first_per_key(passing, self.spec.key, [FEED_FILE] + self.spec.non_key_columns)

    @cached_property
    def _checked(self) -> DataFrame:
        checked, ref_reasons = reference_flags(self.key_survivors, self.spec, self._parents)
        return checked.withColumn("_reasons", ref_reasons)

    @property
    def conformed(self) -> DataFrame:
        """Every feed row, conformed, with feed_file."""
        return self._rows.drop("_reasons")

    @cached_property
    def survivors(self) -> DataFrame:
        """Rows to store, with feed_file."""
        return self._checked.where(F.size("_reasons") == 0).select(*self.spec.column_names, FEED_FILE)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Rows to store and rejected rows together, with feed_file, reason ('rule:column', ';'-separated) and is_rejected.

        Each feed row is checked, and each key deduplicated, once.
        """
        broken = self._rows.where(F.size("_reasons") > 0)
        columns = self.spec.column_names + [FEED_FILE, "_reasons"]
        return (broken.select(*columns).unionByName(self._checked.select(*columns))
                .withColumn("reason", F.array_join("_reasons", ";"))
                .withColumn("is_rejected", F.size("_reasons") > 0)
                .drop("_reasons"))

    @property
    def rejected(self) -> DataFrame:
        """Rejected feed rows with feed_file and reason."""
        return self.outcomes.where("is_rejected").drop("is_rejected")

    @property
    def accepted(self) -> DataFrame:
        """The rows the table stores, in declared column order."""
        return self.survivors.select(*self.spec.column_names)


def plan_load(feed: DataFrame, spec: TableSpec,
              parents: Mapping[str, DataFrame] | None = None) -> LoadPlan:
    """Plan the load of one operational table from its feed.

    `parents` maps each referenced table name to the rows it holds (or will hold).
    """
    return LoadPlan(feed, spec, parents or {})


class OperationalModel:
    """The five operational tables as one uninterrupted load of the feeds would store them."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    def plan(self, table_name: str) -> LoadPlan:
        return self.plans[table_name]

    @cached_property
    def plans(self) -> dict[str, LoadPlan]:
        plans: dict[str, LoadPlan] = {}
        for name in LOAD_ORDER:
            spec = OPERATIONAL[name]
            parents = {p: plans[p].accepted for p in spec.references.values()}
            plans[name] = plan_load(self.feeds.table(spec.feed), spec, parents)
        return plans

    @property
    def stores(self) -> DataFrame:
        return self.plan("stores").accepted

    @property
    def employees(self) -> DataFrame:
        return self.plan("employees").accepted

    @property
    def customers(self) -> DataFrame:
        return self.plan("customers").accepted

    @property
    def products(self) -> DataFrame:
        return self.plan("products").accepted

    @property
    def transactions(self) -> DataFrame:
        return self.plan("transactions").accepted


def dedupe_feed(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """One whole feed row per key, earlier files winning, with no other checks."""
    cols = spec.column_names + [FEED_FILE]
    rows = feed.select(*cols)
    return first_per_key(rows, spec.key, [FEED_FILE] + spec.non_key_columns)
