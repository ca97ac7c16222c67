"""Loads stopped between their writes, and CSV fields of unusual form."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar import queries as q
from tillstar.jobs import feed_load
from tillstar.plans.model import RetailModel
from tillstar.sources.feeds import Feeds
from tillstar.tables import OPERATIONAL


class Stopped(Exception):
    pass


def stop(*_args, **_kwargs):
    raise Stopped


def counts(store):
    return {name: store.count(name) for name in store.specs}


def test_clean_feeds_load_all_tables_or_none(spark, odd, scratch, monkeypatch):
    accepted = RetailModel(spark, odd).ops.plans
    for name, spec in OPERATIONAL.items():
        accepted[name].survivors.write.parquet(f"{scratch}/clean/{spec.feed}.parquet")
    clean = Feeds(spark, f"{scratch}/clean")
    store = feed_load.operational_store(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(Stopped):
            feed_load.load_all_or_nothing(store, clean)
    assert set(counts(store).values()) == {0}
    assert feed_load.load_all_or_nothing(store, clean).isEmpty()
    loaded = counts(store)
    assert loaded == {name: clean.table(spec.feed).count() for name, spec in OPERATIONAL.items()}
    feed_load.load_all_or_nothing(store, clean)
    assert counts(store) == loaded
    # One bad row anywhere keeps every table as it is.
    assert not feed_load.load_all_or_nothing(store, Feeds(spark, odd)).isEmpty()
    assert counts(store) == loaded


def test_calendar(spark, odd):
    days = {r.full_date: r for r in q.dim_date(spark, odd).collect()}
    assert len(days) == (max(days) - min(days)).days + 1
    assert tuple(days[dt.date(2024, 2, 29)]) == (20240229, dt.date(2024, 2, 29), 29, 2, 2024, 1, 5, "Thursday", "February", False)
    assert tuple(days[dt.date(2026, 12, 6)])[5:] == (4, 1, "Sunday", "December", True)
    first, last = Feeds(spark, odd).txn_feed.agg(F.to_date(F.min("transaction_time")), F.to_date(F.max("transaction_time"))).first()
    assert min(days) == min(first, dt.date(2022, 1, 1)) and max(days) == max(last, dt.date(2026, 12, 31))
