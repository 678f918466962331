"""Build and validate bookings: groups of new rows that are inserted into the shop's tables atomically.

A booking is an order with its items and payment, or a return with its items. Monetary columns keep the widened
precision produced by decimal arithmetic until `cast_to_schema` casts them to their declared types.
"""

from collections.abc import Collection, Iterator, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import build_prefilter, skew_join
from tillbook.distributed.ordering import with_global_row_number
from tillbook.operators import inserts, order_ledger, return_ledger
from tillbook.operators.integrity import first_broken_rule
from tillbook.schema import (
    AUDIT_COLUMNS,
    MONEY,
    ORDERS,
    PAYMENTS,
    RETURN_ITEMS,
    RETURNS,
    TABLES,
    Table,
)
from tillbook.session import together
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize, materialize_all

# Maps each table to its header table, whose primary key identifies the booking.
HEADER_TABLES = {
    "orders": ORDERS,
    "order_items": ORDERS,
    "payments": ORDERS,
    "returns": RETURNS,
    "return_items": RETURNS,
}


class Ledger(NamedTuple):
    """The result of booking a feed: new `rows` by table, a `summary` of each booking, and the `unbooked` records."""

    rows: dict[str, DataFrame]
    summary: DataFrame
    unbooked: DataFrame


def book_checkouts(shop: Shop, load_time: datetime) -> Ledger:
    """Price the checkout feed, compute order totals and create payments.

    Payment ids continue from the last stored id and are assigned in `order_id` order.
    """
    headers, lines, last_id = together(
        shop.checkout_lines.sparkSession,
        lambda: materialize(
            order_ledger.checkout_headers(shop.checkout_lines).fillna(
                {"shipping_fee": 0}
            )
        ),
        lambda: materialize(
            order_ledger.priced_lines(shop.checkout_lines, shop.products)
        ),
        lambda: inserts.last_id("payment_id", shop.payments),
    )
    # Sort completed orders first so that an order's row number is also its payment's row number.
    orders = order_ledger.with_totals(headers, lines).selectExpr(
        "*", "NOT status <=> 'completed' AS unpaid"
    )
    orders, _ = with_global_row_number(orders, ["unpaid", "order_id"])
    payments = order_ledger.payments(orders, f"position + {last_id:d} AS payment_id")
    rows = {
        "orders": inserts.apply_defaults(orders, ORDERS, load_time),
        "order_items": order_ledger.order_items(lines, headers),
        "payments": payments.selectExpr(*PAYMENTS.columns),
    }
    return Ledger(
        rows,
        orders,
        lines.where("problem IS NOT NULL").drop("unit_price", "discount_amount"),
    )


def book_return_requests(shop: Shop, load_time: datetime) -> Ledger:
    """Approve or reject each return request in the feed, and allocate each refund across its lines."""
    shop = return_ledger.prefilter_for_requests(shop)
    headers, lines = together(
        shop.return_requests.sparkSession,
        lambda: return_ledger.assign_return_ids(shop),
        lambda: materialize(return_ledger.requested_lines(shop)),
    )
    requests = materialize(return_ledger.evaluate_requests(shop, headers, lines))
    approved = return_ledger.filter_approved_requests(requests)
    rows = {
        "returns": inserts.apply_defaults(approved, RETURNS, load_time),
        "return_items": return_ledger.allocate_refunds(approved, lines).selectExpr(
            *RETURN_ITEMS.columns
        ),
    }
    rejected = requests.where("refusal IS NOT NULL").selectExpr(
        "order_id", "return_id", "reason", "refusal"
    )
    return Ledger(rows, approved, rejected)


def book_feeds(
    shop: Shop, load_time: datetime
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Book both feeds and return the materialized rows by table, plus the `unpriced_lines` and `refused_requests`."""
    checkouts, refunds = together(
        shop.checkout_lines.sparkSession,
        lambda: book_checkouts(shop, load_time),
        lambda: book_return_requests(shop, load_time),
    )
    booked = {
        name: with_audit_times(df, load_time)
        for name, df in (checkouts.rows | refunds.rows).items()
    }
    unbooked = {
        "unpriced_lines": checkouts.unbooked,
        "refused_requests": refunds.unbooked,
    }
    return dict(zip(booked, materialize_all(*booked.values()), strict=True)), unbooked


def book_delivery(
    feeds: Shop, stored: Shop, last_ids: Mapping[str, int], load_time: datetime
) -> dict[str, DataFrame]:
    """Book both feeds against only the `stored` tables; return `split_rejected_bookings` output and unbooked records.

    Payment and return ids are assigned after validation, in `order_id` order, continuing from each table's last id.
    They therefore have no gaps and never cause a rejection. Any return id in the feed is ignored.
    """
    # A delivery has one request per order, so the order id can serve as a provisional return id.
    requests = feeds.return_requests.withColumn("return_id", F.col("order_id"))
    shop = stored.replace(checkout_lines=feeds.checkout_lines, return_requests=requests)
    booked, unbooked = book_feeds(shop, load_time)
    tables = split_rejected_bookings(
        booked,
        materialize(
            find_constraint_violations(
                booked, stored, provisional=(PAYMENTS.key, RETURNS.key)
            )
        ),
    )

    for table in (PAYMENTS, RETURNS):
        accepted = with_global_row_number(tables[table.name], ["order_id"])[0]
        rejected_name = f"refused_{table.name}"
        new_id = F.expr(f"position + {last_ids[table.name]:d}L")
        tables[table.name] = accepted.withColumn(table.key, new_id).drop("position")
        tables[rejected_name] = tables[rejected_name].withColumn(
            table.key, F.expr("bigint(NULL)")
        )
    for name in ("return_items", "refused_return_items"):
        tables[name] = tables[name].withColumnRenamed("return_id", "order_id")
    items = skew_join(
        tables["return_items"],
        tables["returns"].selectExpr("order_id", "return_id"),
        "order_id",
    )
    return tables | {"return_items": items.selectExpr(*RETURN_ITEMS.columns)} | unbooked


def with_audit_times(df: DataFrame, load_time: datetime) -> DataFrame:
    """Fill null audit timestamps with `load_time`."""
    audit_columns = (name for name in AUDIT_COLUMNS if name in df.columns)
    return df.withColumns(
        {name: F.coalesce(name, F.lit(load_time)) for name in audit_columns}
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype.simpleString()})"
            for name, dtype in table.columns.items()
        )
    )


def find_overflows(bookings: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name`, `booking_id` and `rule` of each booking with an amount that overflows its column."""
    return _merge_violations(
        _find_rule_violations(df, name, _overflow_rule_expr(TABLES[name]))
        for name, df in bookings.items()
    )


def find_constraint_violations(
    bookings: Mapping[str, DataFrame], stored: Shop, provisional: Collection[str] = ()
) -> DataFrame:
    """Return the `table_name`, `booking_id` and `rule` of each booking that would violate a constraint in `stored`.

    Bookings that share a value in a unique column are all rejected. A foreign key must reference a stored row or a row
    in the same booking. Uniqueness is not checked for `provisional` columns. Stored rows that the bookings don't
    reference are filtered out at the scan.
    """

    def check_table(name: str, df: DataFrame) -> Iterator[DataFrame]:
        table = TABLES[name]
        yield _find_rule_violations(
            df,
            name,
            f"coalesce({first_broken_rule(table)}, {_overflow_rule_expr(table)})",
        )
        for column in (column for column in table.unique if column not in provisional):
            values = union_by_name(
                source.selectExpr(column)
                for source in (df, build_prefilter(df, column)(stored[name]))
            )
            duplicates = values.groupBy(column).count().where("count > 1")
            yield _find_rule_violations(
                skew_join(df, duplicates, column, "left_semi"),
                name,
                f"'unique:{column}'",
            )
        for column, parent in table.parents.items():
            if parent != HEADER_TABLES[name].name:
                parent_keys = build_prefilter(df, column)(
                    stored[parent].selectExpr(column)
                )
                yield _find_rule_violations(
                    skew_join(df, parent_keys, column, "left_anti"),
                    name,
                    f"'parent:{column}'",
                )
        if table is RETURNS:
            uncompleted = build_prefilter(df, "order_id")(
                stored.orders.where("NOT status <=> 'completed'")
            )
            yield _find_rule_violations(
                skew_join(df, uncompleted, "order_id", "left_semi"),
                name,
                "'gate:order_completed'",
            )

    return _merge_violations(
        violations
        for name, df in bookings.items()
        for violations in check_table(name, df)
    )


def split_rejected_bookings(
    bookings: Mapping[str, DataFrame], violations: DataFrame
) -> dict[str, DataFrame]:
    """Route the rows of bookings with `violations` to `refused_<table>`, and cast the rest to their table's schema."""
    tables = {}
    for name, df in bookings.items():
        header = HEADER_TABLES[name]
        rejected = violations.where(f"table_name = '{header.name}'").selectExpr(
            f"booking_id AS {header.key}", "rule"
        )
        tables[name] = cast_to_schema(
            skew_join(df, rejected, header.key, "left_anti"), TABLES[name]
        )
        tables[f"refused_{name}"] = skew_join(df, rejected, header.key).selectExpr(
            *df.columns, "rule"
        )
    return tables


def _overflow_rule_expr(table: Table) -> str:
    limit = 10 ** (MONEY.precision - MONEY.scale)
    money_columns = (name for name, dtype in table.columns.items() if dtype == MONEY)
    cases = " ".join(
        f"WHEN abs({name}) >= {limit} THEN 'overflow:{name}'" for name in money_columns
    )
    return f"CASE {cases} END"


def _find_rule_violations(df: DataFrame, table_name: str, rule_expr: str) -> DataFrame:
    header = HEADER_TABLES[table_name]
    checked = df.selectExpr(
        f"'{header.name}' AS table_name",
        f"{header.key} AS booking_id",
        f"{rule_expr} AS rule",
    )
    return checked.where("rule IS NOT NULL")


def _merge_violations(violations: Iterator[DataFrame]) -> DataFrame:
    return (
        union_by_name(violations)
        .groupBy("table_name", "booking_id")
        .agg(F.expr("min(rule) AS rule"))
    )
