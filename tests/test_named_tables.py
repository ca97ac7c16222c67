"""Tables found by name in a session that knows only their location."""

from tillstar import queries as q
from tillstar.jobs import named_tables
from tillstar.sources.feeds import Feeds
from tillstar.tables import OPERATIONAL, STAR


def test_later_session_finds_every_table(spark, odd):
    got = {r.table_name: r for r in q.reopen_warehouse_tables(spark, odd).collect()}
    assert set(got) == set(OPERATIONAL) | set(STAR)
    for name, spec in (OPERATIONAL | STAR).items():
        assert list(zip(got[name].columns, got[name].types)) == list(spec.columns)
    assert got["dim_date"].row_count == 1826
    assert got["fact_sales"].row_count == got["transactions"].row_count == q.load_transactions(spark, odd).count()


def test_filling_again_keeps_the_rows(spark, odd, scratch):
    def counts():
        return {r.table_name: r.row_count for r in named_tables.describe_tables(spark, named_tables.open_tables(spark, scratch)).collect()}

    named_tables.fill_tables(spark, Feeds(spark, odd), scratch)
    before = counts()
    named_tables.fill_tables(spark, Feeds(spark, odd), scratch)
    assert counts() == before and before["stores"] > 0
