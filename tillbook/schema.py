"""Schemas for the shop's tables and feeds: columns, keys, allowed values and defaults.

These definitions are shared by the readers, validation, the loaders and the database sink.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
MONEY = DecimalType(14, 2)
RATE = DecimalType(6, 4)

# Columns that default to the load timestamp in every table that has them.
AUDIT_COLUMNS = ("created_at", "updated_at")

# SQL predicate for payments that count as received.
SETTLED_CONDITION = "status IN ('captured', 'authorized')"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its columns in file order, starting with the primary key, and its constraints."""

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    value_lists: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def unique(self) -> tuple[str, ...]:
        return (self.key, *self.also_unique)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required_rules(self) -> dict[str, str]:
        """NOT NULL constraints as SQL predicates, keyed by rule name. A row fails if a predicate is false."""
        return {
            name: f"{name} IS NOT NULL"
            for name in self.columns
            if name not in self.optional
        }

    @property
    def range_rules(self) -> dict[str, str]:
        """Money is never negative; `conditions` adds the table's own limits."""
        return {
            name: f"{name} >= 0"
            for name, dtype in self.columns.items()
            if dtype == MONEY
        } | dict(self.conditions)

    @property
    def value_rules(self) -> dict[str, str]:
        return {
            name: f"{name} IN ({', '.join(map(repr, values))})"
            for name, values in self.value_lists.items()
        }


CUSTOMERS = Table(
    "customers",
    dict(
        customer_id=ID,
        full_name=TEXT,
        email=TEXT,
        city=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
    also_unique=("email",),
)

CATEGORIES = Table(
    "categories",
    dict(category_id=ID, category_name=TEXT, created_at=TIME),
    also_unique=("category_name",),
)

PRODUCTS = Table(
    "products",
    dict(
        product_id=ID,
        category_id=ID,
        sku=TEXT,
        product_name=TEXT,
        unit_cost=MONEY,
        list_price=MONEY,
        is_active=FLAG,
        created_at=TIME,
        updated_at=TIME,
    ),
    also_unique=("sku",),
    parents={"category_id": "categories"},
    defaults={"is_active": "true"},
)

ORDERS = Table(
    "orders",
    dict(
        order_id=ID,
        customer_id=ID,
        order_date=TIME,
        status=TEXT,
        channel=TEXT,
        shipping_fee=MONEY,
        items_subtotal=MONEY,
        discount_total=MONEY,
        order_total=MONEY,
        created_at=TIME,
        updated_at=TIME,
    ),
    parents={"customer_id": "customers"},
    value_lists={"status": ("completed", "cancelled"), "channel": ("web", "app")},
    defaults={
        "shipping_fee": "0",
        "items_subtotal": "0",
        "discount_total": "0",
        "order_total": "0",
    },
)

ORDER_ITEMS = Table(
    "order_items",
    dict(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=COUNT,
        unit_price=MONEY,
        discount_amount=MONEY,
        created_at=TIME,
    ),
    parents={"order_id": "orders", "product_id": "products"},
    conditions={
        "quantity": "quantity > 0",
        "discount_within_line": "discount_amount <= quantity * unit_price",
    },
    defaults={"discount_amount": "0"},
)

PAYMENTS = Table(
    "payments",
    dict(
        payment_id=ID,
        order_id=ID,
        method=TEXT,
        status=TEXT,
        paid_amount=MONEY,
        paid_at=TIME,
        provider_txn_id=TEXT,
        created_at=TIME,
    ),
    optional=("provider_txn_id",),
    parents={"order_id": "orders"},
    value_lists={
        "method": ("cod", "card", "wallet"),
        "status": ("authorized", "captured", "failed", "refunded"),
    },
    defaults={"status": "'captured'"},
)

RETURNS = Table(
    "returns",
    dict(
        return_id=ID,
        order_id=ID,
        status=TEXT,
        return_date=TIME,
        reason=TEXT,
        refund_amount=MONEY,
        created_at=TIME,
    ),
    also_unique=("order_id",),
    parents={"order_id": "orders"},
    value_lists={
        "status": ("requested", "approved", "rejected", "received", "refunded")
    },
    defaults={"status": "'requested'", "refund_amount": "0"},
)

RETURN_ITEMS = Table(
    "return_items",
    dict(
        return_item_id=ID,
        return_id=ID,
        order_item_id=ID,
        quantity=COUNT,
        refund_amount=MONEY,
    ),
    parents={"return_id": "returns", "order_item_id": "order_items"},
    conditions={"quantity": "quantity > 0"},
    defaults={"refund_amount": "0"},
)

# Listed in load order: parent tables come before their children.
TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        CATEGORIES,
        PRODUCTS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        RETURNS,
        RETURN_ITEMS,
    )
}


def get_table(name: str) -> Table:
    """Look up one of the eight tables by a user-supplied name, raising `ValueError` if it is unknown."""
    if name not in TABLES:
        raise ValueError(f"there is no table {name!r}; choose from {', '.join(TABLES)}")
    return TABLES[name]


CHECKOUT_LINES = Table(
    "checkout_lines",
    dict(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=COUNT,
        price_factor=RATE,
        discount_rate=RATE,
        customer_id=ID,
        order_date=TIME,
        status=TEXT,
        channel=TEXT,
        shipping_fee=MONEY,
        pay_method=TEXT,
        pay_status=TEXT,
        pay_delay_seconds=COUNT,
        created_at=TIME,
    ),
)

RETURN_REQUESTS = Table(
    "return_requests",
    dict(
        return_item_id=ID,
        order_id=ID,
        order_item_id=ID,
        quantity=COUNT,
        return_id=ID,
        refund_share=RATE,
        delay_days=COUNT,
        reason=TEXT,
    ),
)

ORDER_CHANGES = Table(
    "order_changes", dict(change_id=ID, op=TEXT, **ORDERS.columns, received_at=TIME)
)

CSV_LINES = Table(
    "csv_lines", dict(export_id=ID, file_name=TEXT, line_no=ID, line_text=TEXT)
)

# Inputs that have not been applied to the tables yet.
FEEDS = {
    table.name: table
    for table in (CHECKOUT_LINES, RETURN_REQUESTS, ORDER_CHANGES, CSV_LINES)
}
