-- The orders that screening keeps.
FROM (
    FROM shop_orders WHERE COLUMNS(*) IS NOT NULL AND status IN ('completed', 'cancelled') AND channel IN ('web', 'app')
        AND least(shipping_fee, items_subtotal, discount_total, order_total) >= 0
)
SEMI JOIN $_kept_customers USING (customer_id)
