SELECT placed.order_id, order_date, count(payment_id) AS matched_payments, coalesce(sum(paid_amount), 0) AS paid_amount,
       min(paid_at) AS first_paid_at, count(payment_id) = 0 AS overdue
FROM shop_orders placed
LEFT JOIN $_settled_payments paid
    ON paid.order_id = placed.order_id AND paid_at BETWEEN order_date AND order_date + INTERVAL 24 HOURS
WHERE placed.status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
