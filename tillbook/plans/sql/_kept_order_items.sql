-- The order items that screening keeps.
FROM (
    FROM shop_order_items WHERE COLUMNS(*) IS NOT NULL AND quantity > 0
        AND discount_amount BETWEEN 0 AND quantity * unit_price::DECIMAL(20, 2)
)
SEMI JOIN $_kept_orders USING (order_id)
SEMI JOIN $_kept_products USING (product_id)
