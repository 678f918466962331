SELECT order_id, coalesce(payments, 0) AS settled_payments, coalesce(received, 0) AS paid_amount,
       coalesce(CASE WHEN status = 'completed' THEN order_total END, 0) AS amount_due,
       paid_amount - amount_due AS difference,
       CASE WHEN shop_orders.order_id IS NULL THEN 'no_order'
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN payments IS NULL THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS issue
FROM shop_orders
FULL JOIN (
    SELECT order_id, count(*) AS payments, sum(paid_amount) AS received
    FROM $_settled_payments WHERE order_id IS NOT NULL GROUP BY ALL
) USING (order_id)
WHERE abs(difference) > 0.01
