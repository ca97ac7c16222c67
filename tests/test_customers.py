"""Linked customers, matched returns and recommendations on small rows, and how good recommendations are."""

import datetime as dt
from collections import Counter, defaultdict

from tillstar import queries as q
from tillstar.plans import customers, reports
from tillstar.plans.model import RetailModel

FACTS = "invoice_id string, line_id int, transaction_type string, transaction_time timestamp_ntz, customer_id bigint, product_id bigint"


def test_shared_contacts_make_one_person(spark):
    # All addresses and numbers are made up for this test.
    rows = [(5, " Ann@x.org ", None), (3, "ann@X.org", "+84 12-34"), (9, None, "01234"), (4, None, " +841234"), (7, "", "-"), (8, "", "-"),
            (6, "É@x.org", None), (2, "é@x.org", None)]
    got = {r.customer_id: (r.person_id, r.customers) for r in customers.linked_customers(
        spark.createDataFrame(rows, "customer_id bigint, email string, telephone string")).collect()}
    assert got == {5: (3, 4), 3: (3, 4), 9: (3, 4), 4: (3, 4), 7: (7, 1), 8: (8, 1), 6: (6, 1), 2: (2, 1)}
    # A long chain: each customer shares the number of the one before and the address of the one after.
    chain = [(k, f"{k // 2}@z.org", str((k + 1) // 2 + 1000)) for k in range(40)]
    got = customers.linked_customers(spark.createDataFrame(chain, "customer_id bigint, email string, telephone string")).collect()
    assert {(r.person_id, r.customers) for r in got} == {(0, 40)}


def test_returns_find_the_latest_earlier_sale(spark):
    def at(day, hour=9, month=1):
        return dt.datetime(2024, month, day, hour)

    rows = [("a", 1, "Sale", at(1), 1, 7), ("b", 2, " sale", at(5), 1, 7), ("b", 1, "SALE", at(5), 1, 7), ("z", 1, "Sale", at(9), 1, 7),
            ("r1", 1, "Return", at(9), 1, 7), ("r2", 1, "return ", at(9, 10), 1, 7), ("r3", 1, "Return", at(1, month=6), 1, 7),
            ("r4", 1, "Return", at(1), 1, 7), ("r5", 1, "Return", at(9), 1, 8), ("r6", 1, "Return", None, 1, 7), ("r7", 1, "Return", at(9), None, 7),
            ("r8", 1, "Swap", at(9), 1, 7)]
    got = {r.invoice_id: tuple(r)[4:] for r in customers.returns_with_sales(spark.createDataFrame(rows, FACTS)).collect()}
    nothing = (None, None, None)
    assert got == {"r1": ("b", 2, 4), "r2": ("z", 1, 0), "r3": ("z", 1, 144), "r4": nothing, "r5": nothing, "r6": nothing, "r7": nothing}


def test_related_products_come_first(spark):
    day = dt.datetime(2024, 1, 1)
    # Products 1 and 2 always sell together; 3 to 5 are popular on their own.
    baskets = [(f"t{k}", k, (1, 2)) for k in range(30)] + [(f"p{k}", 100 + k, (3 + k % 3,)) for k in range(120)] + [("new", 999, (1,))]
    rows = [(invoice, line, "Sale", day, customer, product) for invoice, customer, products in baskets for line, product in enumerate(products)]
    rows.append(("later", 1, "Sale", day + dt.timedelta(days=9), 999, 2))
    got = customers.recommended_products(spark.createDataFrame(rows, FACTS), day.date(), most=3)
    assert [r.product_id for r in got.where("customer_id = 999").orderBy("rank").collect()] == [2, 3, 4]


def test_recommendations_are_as_good_as_best_sellers(spark, sf001):
    got = defaultdict(set)
    for r in q.recommend_products(spark, sf001).collect():
        assert r.product_id not in got[r.customer_id]
        got[r.customer_id].add(r.product_id)
    lines = reports.sale_lines(RetailModel(spark, sf001).fact_sales).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    sold = lines.select("customer_id", "product_id", "sale_date").distinct().collect()
    until = max(r.sale_date for r in sold) - q.RECOMMEND_FROM
    past, later = defaultdict(set), defaultdict(set)
    for r in sold:
        (past if r.sale_date <= until else later)[r.customer_id].add(r.product_id)
    assert set(got) == set(past)
    assert not any(got[c] & past[c] for c in past)
    buyers = Counter(p for products in past.values() for p in products)
    best = sorted(buyers, key=lambda p: (-buyers[p], p))
    assert all(len(got[c]) == min(10, len(best) - len(past[c])) for c in past)
    tested = [c for c in past if later[c] - past[c]]
    plain = sum(bool(later[c] & set([p for p in best if p not in past[c]][:10])) for c in tested)
    assert sum(bool(later[c] & got[c]) for c in tested) >= 0.9 * plain
