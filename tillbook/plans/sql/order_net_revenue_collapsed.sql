SELECT order_id, customer_id, order_date, channel, status, coalesce(payments, 0) AS settled_payments,
       coalesce(received, 0) AS paid_amount, coalesce(refunded, 0) AS refund_amount,
       paid_amount - refund_amount AS net_revenue
FROM shop_orders
LEFT JOIN (SELECT order_id, count(*) AS payments, sum(paid_amount) AS received FROM $_settled_payments GROUP BY ALL)
    USING (order_id)
LEFT JOIN (SELECT order_id, sum(refund_amount) AS refunded FROM shop_returns GROUP BY ALL) USING (order_id)
