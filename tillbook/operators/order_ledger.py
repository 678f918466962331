"""Transform unpriced checkout lines into order items, order totals and payments."""

from pyspark.sql import DataFrame

from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import select_one_per_group
from tillbook.functions import exprs
from tillbook.functions.dates import add_seconds
from tillbook.functions.money import amount
from tillbook.operators.facts import COMPLETED
from tillbook.schema import ORDER_ITEMS, PAYMENTS

TOTALS = ("items_subtotal", "discount_total", "order_total")

_LINE_COLUMNS = ("product_id", "quantity", "price_factor", "discount_rate")

# Validation rules a line must pass to be priced, keyed by the name reported on failure.
_PRICING_RULES = {
    "quantity": "quantity > 0",
    "list_price": "list_price >= 0",
    "price_factor": "price_factor >= 0",
    "discount_rate": "discount_rate >= 0",
}


def checkout_headers(checkout_lines: DataFrame) -> DataFrame:
    """Return one header per order. Every line repeats the header, so conflicts resolve to the lowest `order_item_id`."""
    headers = select_one_per_group(
        checkout_lines.drop(*_LINE_COLUMNS), ["order_id"], "min", by=["order_item_id"]
    )
    return headers.drop("order_item_id")


def priced_lines(checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate and price checkout lines. Invalid lines stay unpriced, with the first failing column in `problem`.

    The unit price is the list price times the line's price factor. The discount is a fraction of the line's gross
    value, capped at 100%. Both are rounded to cents.
    """
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in _PRICING_RULES.items()
    )
    unit_price = "if(problem IS NULL, round(list_price * price_factor, 2), NULL)"
    discount = f"quantity * {unit_price} * least(discount_rate, 1)"
    return (
        checkout_lines.selectExpr("order_item_id", "order_id", *_LINE_COLUMNS)
        .distinct()
        .join(products.selectExpr("product_id", "list_price"), "product_id", "left")
        .selectExpr("*", f"CASE {when_clauses} END AS problem")
        .selectExpr(
            "*",
            f"{amount(unit_price)} AS unit_price",
            f"{amount(discount)} AS discount_amount",
        )
    )


def order_items(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Convert valid `priced_lines` to order items, taking `created_at` from the order header."""
    valid_lines = skew_join(
        lines.where("problem IS NULL"),
        headers.selectExpr("order_id", "created_at"),
        "order_id",
    )
    return valid_lines.selectExpr(*ORDER_ITEMS.columns)


def with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's `TOTALS` columns from `items`, and add the `line_count` and `priced_lines` counts.

    Nulls are ignored, so the total of an order without lines is its shipping fee. The total is floored at 0.
    """
    measures = exprs(
        "count(*) AS lines",
        "count(unit_price) AS priced",
        "sum(quantity * unit_price) AS gross",
        "sum(discount_amount) AS discount",
    )
    orders_with_sums = orders.drop(*TOTALS).join(
        items.groupBy("order_id").agg(*measures), "order_id", "left"
    )
    return orders_with_sums.selectExpr(
        "* EXCEPT (lines, priced, gross, discount)",
        "coalesce(lines, 0) AS line_count",
        "coalesce(priced, 0) AS priced_lines",
        f"{amount('coalesce(gross, 0)')} AS items_subtotal",
        f"{amount('coalesce(discount, 0)')} AS discount_total",
        "greatest(items_subtotal - discount_total + coalesce(shipping_fee, 0), 0) AS order_total",
    )


def payments(headers_with_totals: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build one payment per completed checkout for its order total. Failed payments have amount 0 and no transaction id."""
    is_failed = "pay_status <=> 'failed'"
    paid_at = add_seconds("order_date", "pay_delay_seconds")
    return headers_with_totals.where(COMPLETED).selectExpr(
        *extra_exprs,
        "order_id",
        "pay_method AS method",
        f"coalesce(pay_status, {PAYMENTS.defaults['status']}) AS status",
        f"if({is_failed}, 0, order_total) AS paid_amount",
        f"{paid_at} AS paid_at",
        f"if({is_failed}, NULL, format_string('TXN-%010d', order_id)) AS provider_txn_id",
        f"greatest({paid_at}, created_at) AS created_at",
    )
