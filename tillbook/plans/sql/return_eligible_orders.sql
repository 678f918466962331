SELECT order_id, order_date, paid_amount
FROM shop_orders
JOIN (
    SELECT order_id, paid_amount FROM shop_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id DESC) = 1
) USING (order_id)
WHERE status = 'completed' AND paid_amount > 0
