-- The return items that screening keeps.
FROM (
    FROM shop_return_items WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND refund_amount >= 0
)
SEMI JOIN $_kept_returns USING (return_id)
SEMI JOIN $_kept_order_items USING (order_item_id)
