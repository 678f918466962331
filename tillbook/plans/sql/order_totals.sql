SELECT shop_orders.* REPLACE (
    coalesce(gross, 0) AS items_subtotal,
    coalesce(discount, 0) AS discount_total,
    greatest(coalesce(gross, 0) - coalesce(discount, 0) + coalesce(shipping_fee, 0), 0) AS order_total
)
FROM shop_orders
LEFT JOIN (SELECT order_id, sum(gross) AS gross, sum(discount_amount) AS discount FROM $_order_lines GROUP BY ALL)
    USING (order_id)
