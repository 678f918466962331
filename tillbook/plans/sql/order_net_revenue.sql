SELECT order_id, customer_id, order_date, channel, status,
       coalesce(received, 0) AS paid_amount, coalesce(refunded, 0) AS refund_amount,
       paid_amount - refund_amount AS net_revenue
FROM shop_orders
LEFT JOIN (SELECT order_id, paid_amount AS received FROM $_settled_payments) USING (order_id)
LEFT JOIN (SELECT order_id, refund_amount AS refunded FROM shop_returns) USING (order_id)
