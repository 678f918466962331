SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
       sum(net_revenue) AS monetary
FROM $order_net_revenue
WHERE order_id IN (SELECT order_id FROM $_purchases) AND order_id IN (SELECT order_id FROM $_settled_payments)
GROUP BY ALL
