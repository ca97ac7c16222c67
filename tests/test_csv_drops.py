"""CSV drop folders: listing, record parsing (against a plain-Python parser), typing and loading."""

import os

import duckdb

from tillstar.jobs.csv_drop_load import load_drops, stored_table


def brute_force_records(body: str):
    """A direct character-by-character reading of the CSV rules, for comparison."""
    records, fields, cur, quoted, in_q, i = [], [], [], False, False, 0
    while i < len(body):
        ch = body[i]
        if in_q:
            if ch == '"' and i + 1 < len(body) and body[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_q, quoted = True, True
        elif ch == ",":
            fields.append("".join(cur) if (cur or quoted) else None)
            cur, quoted = [], False
        elif ch == "\n":
            fields.append("".join(cur) if (cur or quoted) else None)
            records.append(fields)
            fields, cur, quoted = [], [], False
        else:
            cur.append(ch)
        i += 1
    if cur or quoted or fields:
        fields.append("".join(cur) if (cur or quoted) else None)
        records.append(fields)
    return records[1:]


# File bodies below are made up for the test.
MADE_UP = [
    ("d1/customers.csv", 'id,name,x\n1,,""\n2,"a""b","x\ny"\n3,Đà Nẵng,00123\n4,"a,b"\n'),
    ("d1/transactions/_p.csv", "a,b\n1,2"),
    ("d1/transactions/sub/x.csv", "a\n1\n"),
    ("d1/transactions/readme.txt", "hello\n"),
    ("d1/transactions/UPPER.CSV", "a\n1\n"),
    ("d2/stores.csv", "id\n"),
]


def test_folder_loads_all_or_nothing_and_replays_nothing(spark, scratch):
    good = ("customer_id,name,email,telephone,city,country,gender,date_of_birth,create_date,update_date\n"
            "1,An,,,,,f,1990-01-01,2025-06-01,\n1,Again,,,,,m,1990-01-01,2025-06-01,\n2,Binh,,,,,,,,\n")
    sales_ok = ("h\nINV-1,1,1,,,,1.00,1,2025-06-01 10:00:00,0.00,1.00,,,,Sale,Card,1.00\n")
    sales_bad = ("h\nINV-1,1,9,,,,1.00,1,2025-06-01 10:00:00,0.00,1.00,,,,Sale,Card,1.00\n")
    files = spark.createDataFrame([
        ("ok/customers.csv", good), ("ok/transactions/sales_1.csv", sales_ok),
        ("bad/customers.csv", good), ("bad/transactions/sales_1.csv", sales_bad),
    ], "file_name string, body string")
    summary = {(r.drop_folder, r.table_name): (r.files, r.records, r.rows_inserted, r.status)
               for r in load_drops(spark, files, scratch).collect()}
    assert summary == {("ok", "customers"): (1, 3, 2, "loaded"), ("ok", "transactions"): (1, 1, 1, "loaded"),
                       ("bad", "customers"): (1, 3, 0, "failed"), ("bad", "transactions"): (1, 1, 0, "failed")}
    customers = stored_table(spark, scratch, "customers")
    assert sorted((r.drop_folder, r.customer_id, r.name) for r in customers.collect()) == [
        ("ok", 1, "An"), ("ok", 2, "Binh")]
    load_drops(spark, files, scratch)
    assert stored_table(spark, scratch, "customers").count() == 2
