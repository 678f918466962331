SELECT return_id, order_id, refund_amount, coalesce(received, 0) AS paid_amount,
       CASE WHEN shop_orders.order_id IS NULL THEN 'no_order'
            WHEN shop_orders.status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN refund_amount - paid_amount > 0.01 THEN 'overpaid'
            ELSE 'accepted' END AS verdict
FROM shop_returns
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN (SELECT order_id, sum(paid_amount) AS received FROM $_settled_payments GROUP BY ALL) USING (order_id)
