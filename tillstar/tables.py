"""Table declarations.

Each operational table is declared once: its columns and types, its key, the
columns that must be present, the text length limits and the references to
parent tables. The declaration drives feed loading, quality checks, CSV typing
and DDL. The star-schema tables are declared the same way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


def _parse(ddl: str) -> list[tuple[str, str]]:
    cols = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        cols.append((name, typ.strip()))
    return cols


@dataclass(frozen=True)
class TableSpec:
    """One table: columns in order, key, required columns, limits, references."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)
    feed: str | None = None
    # Stored layout: (partition column, SQL expression over the table's columns).
    partition_by: tuple[tuple[str, str], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.key]

    @property
    def not_null(self) -> list[str]:
        """Key columns first, then the other required columns, without repeats."""
        out = list(self.key)
        out += [c for c in self.required if c not in out]
        return out

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in self.columns))

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    def stored_struct(self) -> T.StructType:
        """Columns as stored: the declared ones plus the partition columns (int)."""
        extra = "".join(f", {name} int" for name, _ in self.partition_by)
        return T.StructType.fromDDL(self.ddl() + extra)


STORES = TableSpec(
    name="stores",
    columns=tuple(_parse(
        "store_id bigint, country string, city string, store_name string, "
        "number_of_employees int, zip_code string, latitude decimal(10,8), "
        "longitude decimal(11,8), create_date date, update_date date, is_active boolean")),
    key=("store_id",),
    lengths={"country": 100, "city": 100, "store_name": 255, "zip_code": 20},
    feed="store_feed",
)

EMPLOYEES = TableSpec(
    name="employees",
    columns=tuple(_parse(
        "employee_id bigint, store_id bigint, name string, position string, "
        "create_date date, update_date date, is_active boolean")),
    key=("employee_id",),
    required=("store_id", "name"),
    lengths={"name": 255, "position": 100},
    references={"store_id": "stores"},
    feed="staff_feed",
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=tuple(_parse(
        "customer_id bigint, name string, email string, telephone string, city string, "
        "country string, gender string, date_of_birth date, create_date date, update_date date")),
    key=("customer_id",),
    required=("name",),
    lengths={"name": 255, "email": 255, "telephone": 50, "city": 100, "country": 100, "gender": 1},
    feed="shopper_feed",
)

PRODUCTS = TableSpec(
    name="products",
    columns=tuple(_parse(
        "product_id bigint, category string, sub_category string, description_en string, "
        "color string, sizes string, production_cost decimal(10,2), create_date date, "
        "update_date date, is_active boolean")),
    key=("product_id",),
    lengths={"category": 100, "sub_category": 100, "description_en": 500, "color": 100, "sizes": 100},
    feed="product_feed",
)

TRANSACTIONS = TableSpec(
    name="transactions",
    columns=tuple(_parse(
        "invoice_id string, line int, customer_id bigint, product_id bigint, size string, "
        "color string, unit_price decimal(10,2), quantity int, transaction_time timestamp_ntz, "
        "discount decimal(10,2), line_total decimal(12,2), store_id bigint, employee_id bigint, "
        "sku string, transaction_type string, payment_method string, invoice_total decimal(12,2)")),
    key=("invoice_id", "line"),
    lengths={"invoice_id": 50, "size": 10, "color": 50, "sku": 100,
             "transaction_type": 50, "payment_method": 50},
    references={"customer_id": "customers", "product_id": "products",
                "store_id": "stores", "employee_id": "employees"},
    feed="txn_feed",
)

# Parents before children: the order in which operational tables load.
LOAD_ORDER = ("customers", "stores", "employees", "products", "transactions")

OPERATIONAL = {t.name: t for t in (CUSTOMERS, STORES, EMPLOYEES, PRODUCTS, TRANSACTIONS)}

FEED_FILE = "feed_file"


DIM_DATE = TableSpec(
    name="dim_date",
    columns=tuple(_parse(
        "date_id int, full_date date, day int, month int, year int, quarter int, "
        "day_of_week int, day_name string, month_name string, is_weekend boolean")),
    key=("date_id",),
)

DIM_STORES = TableSpec(
    name="dim_stores",
    columns=tuple(_parse(
        "store_id bigint, store_name string, city string, country string, zip_code string, "
        "latitude decimal(10,8), longitude decimal(11,8), create_date date, update_date date, "
        "is_active boolean")),
    key=("store_id",),
)

DIM_PRODUCTS = TableSpec(
    name="dim_products",
    columns=tuple(_parse(
        "product_id bigint, category string, sub_category string, description string, "
        "base_cost decimal(10,2), size string, color string, create_date date, update_date date, "
        "is_active boolean")),
    key=("product_id",),
)

DIM_CUSTOMERS = TableSpec(
    name="dim_customers",
    columns=tuple(_parse(
        "customer_id bigint, name string, email string, telephone string, city string, "
        "country string, gender string, date_of_birth date, create_date date, update_date date")),
    key=("customer_id",),
)

DIM_EMPLOYEES = TableSpec(
    name="dim_employees",
    columns=tuple(_parse(
        "employee_key bigint, employee_id bigint, name string, position string, store_id bigint, "
        "start_date date, end_date date, is_current boolean")),
    key=("employee_key",),
)

FACT_SALES = TableSpec(
    name="fact_sales",
    columns=tuple(_parse(
        "invoice_id string, transaction_type string, payment_method string, sku string, "
        "color string, size string, quantity int, unit_price decimal(10,2), "
        "discount decimal(10,2), line_total decimal(12,2), cost_amount decimal(12,2), "
        "profit_amount decimal(12,2), transaction_time timestamp_ntz, line_id int, date_id int, "
        "customer_id bigint, store_id bigint, product_id bigint, employee_id bigint")),
    key=(),
    # Facts are stored by sale month (yyyymm), so date-bounded reads and daily appends prune files.
    partition_by=(("sale_month", "CAST(date_id DIV 100 AS INT)"),),
)

STAR = {t.name: t for t in (DIM_DATE, DIM_STORES, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_EMPLOYEES, FACT_SALES)}

# Business keys used when an append skips rows already stored.
STAR_BUSINESS_KEYS = {
    "dim_stores": ("store_id",),
    "dim_products": ("product_id",),
    "dim_customers": ("customer_id",),
    "dim_employees": ("employee_id",),
    "fact_sales": ("invoice_id", "line_id"),
    "dim_date": ("date_id",),
}
