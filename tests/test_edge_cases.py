"""Hand-built edge cases for the operators, plans and jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillstar.jobs import feed_load, warehouse_load
from tillstar.operators.keys import assign_sequential_keys
from tillstar.operators.merge import near_keys
from tillstar.plans import extract, star
from tillstar.plans.operational import plan_load
from tillstar.sinks.store import TableStore
from tillstar.sources.nanos import nanos_to_timestamp_ntz
from tillstar.tables import OPERATIONAL, STORES, TRANSACTIONS

STORE_COLS = STORES.column_names + ["feed_file"]


def store_rows(spark, rows):
    """rows: (store_id, city, feed_file) with the other columns null."""
    full = [(sid, None, city, None, None, None, None, None, dt.date(2022, 6, 1), None, True, f)
            for sid, city, f in rows]
    return spark.createDataFrame(full, STORES.ddl() + ", feed_file string")


def txn_rows(spark, rows):
    """rows: dicts of transaction columns; missing ones are null."""
    cols = TRANSACTIONS.column_names + ["feed_file"]
    data = [tuple(r.get(c, "transactions/sales_20240101.csv" if c == "feed_file" else None) for c in cols)
            for r in rows]
    return spark.createDataFrame(data, TRANSACTIONS.ddl() + ", feed_file string")


def test_first_row_per_key_wins(spark):
    feed = store_rows(spark, [(1, "b", "stores.csv"), (1, "a", "stores.csv"), (2, "c", "stores.csv")])
    out = plan_load(feed, STORES).accepted.select("store_id", "city").orderBy("store_id").collect()
    assert [tuple(r) for r in out] == [(1, "a"), (2, "c")]


def test_earlier_file_beats_later_file(spark):
    feed = store_rows(spark, [(1, "a", "stores/changes_02.csv"), (1, "z", "stores/changes_01.csv")])
    out = plan_load(feed, STORES).accepted.select("city").collect()
    assert [r.city for r in out] == ["z"]


def test_insert_if_absent_replay_inserts_nothing(spark, scratch):
    store = feed_load.operational_store(spark, scratch)
    feed_load.load_table(store, store_rows(spark, [(1, "old", "stores.csv")]), "stores")
    batch = store_rows(spark, [(1, "new", "stores.csv"), (2, "x", "stores.csv")])
    first = feed_load.load_table(store, batch, "stores")
    second = feed_load.load_table(store, batch, "stores")
    assert (first.rows_inserted, second.rows_inserted) == (1, 0)
    got = sorted(tuple(r) for r in store.read("stores").select("store_id", "city").collect())
    assert got == [(1, "old"), (2, "x")]


def test_load_of_many_keys_reads_their_range(spark, scratch):
    spark.range(1000).repartitionByRange(10, "id").write.parquet(f"{scratch}/stored")
    batch = spark.createDataFrame([(205,), (None,), (390,)], "id bigint")
    near = near_keys(spark.read.parquet(f"{scratch}/stored"), batch, "id", listed=1)
    assert [near.agg(F.min("id"), F.max("id"), F.count("*")).first()[k] for k in range(3)] == [205, 390, 186]
    assert "GreaterThanOrEqual(id,205), LessThanOrEqual(id,390)" in near._jdf.queryExecution().executedPlan().toString()
    assert near_keys(near, batch.limit(0), "id").isEmpty()


def test_small_load_of_scattered_keys_reads_few_files(spark, scratch):
    # Every file spans nearly the same range and has too many numbers for a dictionary; only Bloom filters tell files apart.
    store = TableStore(spark, scratch, OPERATIONAL)
    rows = spark.range(1_600_000).select((F.col("id") * 2).alias("store_id"), F.col("id").cast("string").alias("city"))
    store.append("stores", rows.repartition(8, "store_id"))

    def rows_scanned(df):
        df.collect()
        return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    batch = spark.createDataFrame([(40_000,), (None,), (900_001,), (3_000_003,)], "store_id bigint")
    near = near_keys(store.read("stores"), batch, "store_id")
    assert [r.store_id for r in near.collect()] == [40_000]
    assert 0 < rows_scanned(near) <= 400_000
    assert rows_scanned(near_keys(store.read("stores"), batch, "store_id", listed=2)) > 1_200_000


def test_over_long_text_rejected_and_trailing_spaces_trimmed(spark):
    feed = txn_rows(spark, [
        {"invoice_id": "INV-1", "line": 1, "size": "ABCDEFGHIJK"},          # 11 letters: rejected
        {"invoice_id": "INV-2", "line": 1, "size": "ABCDEFGHIJ   "},        # fits once spaces go
        {"invoice_id": "INV-3", "line": 1, "size": "AB  "},                 # fits: kept as given
    ])
    empty = {p: spark.createDataFrame([], OPERATIONAL[p].struct()) for p in ("customers", "products",
                                                                             "stores", "employees")}
    plan = plan_load(feed, TRANSACTIONS, empty)
    got = {r.invoice_id: r.size for r in plan.accepted.collect()}
    assert got == {"INV-2": "ABCDEFGHIJ", "INV-3": "AB  "}
    reasons = [r.reason for r in plan.rejected.collect()]
    assert reasons == ["too_long:size"]


def test_null_reference_passes_unknown_reference_rejected(spark):
    feed = txn_rows(spark, [
        {"invoice_id": "INV-1", "line": 1, "customer_id": None},
        {"invoice_id": "INV-2", "line": 1, "customer_id": 99},
    ])
    parents = {p: spark.createDataFrame([], OPERATIONAL[p].struct())
               for p in ("customers", "products", "stores", "employees")}
    plan = plan_load(feed, TRANSACTIONS, parents)
    assert [r.invoice_id for r in plan.accepted.collect()] == ["INV-1"]
    assert [r.reason for r in plan.rejected.collect()] == ["foreign_key:customer_id"]


def test_day_extract_bounds_and_time_text(spark):
    times = [dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1, 23, 59, 59, 999999), dt.datetime(2024, 7, 2),
             None, dt.datetime(2024, 2, 29, 23, 59, 59, 999000)]
    feed = txn_rows(spark, [{"invoice_id": f"I{i}", "line": 1, "transaction_time": t} for i, t in enumerate(times)])
    day = extract.extract_transactions_day(feed.drop("feed_file"), dt.date(2024, 7, 1))
    assert sorted(r.invoice_id for r in day.collect()) == ["I0", "I1"]
    facts = {r.invoice_id: r for r in star.fact_sales(extract.extract_transactions(feed.drop("feed_file"))).collect()}
    assert facts["I4"].transaction_time == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert facts["I4"].date_id == 20240229
    assert facts["I3"].transaction_time is None and facts["I3"].date_id is None
    raw = {r.invoice_id: r.date for r in extract.extract_transactions(feed.drop("feed_file")).collect()}
    assert raw["I4"] == "2024-02-29 23:59:59"


def test_unparsable_time_text_is_an_error(spark):
    raw = spark.createDataFrame([("INV-1", 1, "not a time")], "invoice_id string, line int, date string")
    cols = {c: F.lit(None) for c in ["transaction_type", "payment_method", "sku", "color", "size", "quantity",
                                     "unit_price", "discount", "line_total", "customer_id", "store_id",
                                     "product_id", "employee_id"]}
    with pytest.raises(Exception):
        star.fact_sales(raw.withColumns(cols)).collect()


def test_transform_for_rejects_unknown_targets():
    for name in ("dim_date", "Dim_Stores", "nope"):
        with pytest.raises(ValueError):
            star.transform_for(name)


def test_calendar_rows(spark):
    d = star.dim_date(spark)
    assert d.count() == 1826
    assert d.where("is_weekend").count() == 522
    got = {r.full_date: (r.day_of_week, r.day_name, r.is_weekend) for r in
           d.where(F.col("full_date").isin(dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 2, 29))).collect()}
    assert got == {dt.date(2022, 1, 1): (7, "Saturday", True), dt.date(2022, 1, 2): (1, "Sunday", True),
                   dt.date(2024, 2, 29): (5, "Thursday", False)}
    assert star.dim_date(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_sequential_keys_continue_and_ignore_partitioning(spark):
    a = spark.createDataFrame([(30,), (10,), (20,)], "employee_id long").repartition(3)
    ka = assign_sequential_keys(a, ["employee_id"], "k", n_ranges=2)
    assert sorted((r.employee_id, r.k) for r in ka.collect()) == [(10, 1), (20, 2), (30, 3)]
    b = spark.createDataFrame([(5,), (40,)], "employee_id long")
    kb = assign_sequential_keys(b, ["employee_id"], "k", start_after=3)
    assert sorted((r.employee_id, r.k) for r in kb.collect()) == [(5, 4), (40, 5)]
    big = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("employee_id")).repartition(7)
    kk = assign_sequential_keys(big, ["employee_id"], "k", n_ranges=5)
    assert kk.where(F.col("k") != F.col("employee_id") + 1).count() == 0


def test_margin(spark):
    fact = spark.createDataFrame([("I1", 1, 7, 3, "27.00"), ("I2", 1, 8, 1, "5.00")],
                                 "invoice_id string, line_id int, product_id long, quantity int, line_total string")
    fact = fact.withColumn("line_total", F.col("line_total").cast("decimal(12,2)")) \
        .withColumn("cost_amount", F.lit(0).cast("decimal(12,2)")) \
        .withColumn("profit_amount", F.lit(0).cast("decimal(12,2)"))
    dim = spark.createDataFrame([(7, "4.00")], "product_id long, base_cost string") \
        .withColumn("base_cost", F.col("base_cost").cast("decimal(10,2)"))
    got = {r.invoice_id: (r.cost_amount, r.profit_amount) for r in star.fact_sales_margin(fact, dim).collect()}
    assert str(got["I1"][0]) == "12.00" and str(got["I1"][1]) == "15.00"
    assert got["I2"] == (None, None)


def test_nanoseconds_to_microsecond_time(spark):
    got = spark.range(1).select(nanos_to_timestamp_ntz(F.lit(1700000000123456789)).alias("t"),
                                nanos_to_timestamp_ntz(F.lit(-1)).alias("u")).first()
    assert got.t == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert got.u == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)


def test_day_filter_reaches_the_parquet_scan(spark, scratch):
    from tillstar.plans.model import RetailModel
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = os.path.join(scratch, "transactions")
    RetailModel(spark, root).ops.transactions.write.parquet(path)
    day = extract.extract_transactions_day(spark.read.parquet(path), dt.date(2024, 7, 1))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_time), GreaterThanOrEqual(transaction_time" in plan
    cpath = os.path.join(scratch, "customers")
    RetailModel(spark, root).ops.customers.write.parquet(cpath)
    changed = extract.changed_rows(spark.read.parquet(cpath), dt.date(2024, 7, 1))
    assert "EqualTo(update_date,2024-07-01)" in changed._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in RetailModel(spark, root).fact_sales._jdf.queryExecution().executedPlan().toString()


def test_calendar_table_is_replaced_whole(spark, scratch):
    wh = warehouse_load.warehouse_store(spark, scratch)
    assert warehouse_load.load_calendar(spark, wh) == 1826
    assert warehouse_load.load_calendar(spark, wh, dt.date(2024, 1, 1), dt.date(2024, 1, 31)) == 31
    wh.register_views()
    assert spark.sql("SELECT min(full_date) AS d FROM dim_date").first().d == dt.date(2024, 1, 1)
