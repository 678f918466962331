"""The net revenue view, defined in Spark SQL so that it can be stored alongside the tables."""

from collections.abc import Sequence

from tillbook.functions.money import amount
from tillbook.schema import SETTLED_CONDITION

NET_REVENUE_VIEW = "v_order_net_revenue"


def net_revenue_template(scope_columns: Sequence[str] = ()) -> str:
    """Return the view's SQL template, with the placeholders `{orders}`, `{payments}` and `{returns}`.

    The query is equivalent to two left joins from orders. Spark cannot split a skewed key on the right side of a left
    join, so orders without a payment or a return get a null placeholder row instead. Both joins then become inner
    joins, and the order columns are only carried through the last one. The hash column forces the first join to use
    its own shuffles, as in `skew_join`.
    """
    join_key = ", ".join([*scope_columns, "order_id"])
    paid = "coalesce(paid_amount, 0)"
    refunded = "coalesce(refund_amount, 0)"
    return f"""
        WITH settled AS (
            SELECT {join_key}, payment_id, paid_amount FROM {{payments}} WHERE {SETTLED_CONDITION}
        ), found AS (
            SELECT {join_key}, bit_or(kind) AS kinds
            FROM (
                SELECT {join_key}, 0 AS kind FROM {{orders}}
                UNION ALL SELECT {join_key}, 1 FROM settled
                UNION ALL SELECT {join_key}, 2 FROM {{returns}}
            )
            GROUP BY {join_key}
        ), paid AS (
            SELECT {join_key}, paid_amount FROM (SELECT DISTINCT * FROM settled)
            UNION ALL SELECT {join_key}, NULL FROM found WHERE kinds & 1 = 0
        ), refunded AS (
            SELECT {join_key}, refund_amount FROM {{returns}}
            UNION ALL SELECT {join_key}, NULL FROM found WHERE kinds & 2 = 0
        )
        SELECT {join_key}, customer_id, order_date, channel, status,
               {paid} AS paid_amount, {refunded} AS refund_amount, {amount(f"{paid} - {refunded}")} AS net_revenue
        FROM (SELECT *, xxhash64({join_key}) AS route FROM paid)
        JOIN (SELECT *, xxhash64({join_key}) AS route FROM refunded) USING (route, {join_key})
        JOIN {{orders}} USING ({join_key})
    """


VIEWS = {
    NET_REVENUE_VIEW: net_revenue_template().format(
        orders="orders", payments="payments", returns="returns"
    )
}
