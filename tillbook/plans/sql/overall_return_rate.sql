SELECT count(*) FILTER (order_id IN (SELECT order_id FROM shop_returns)) AS returned_orders,
       count(*) AS completed_orders,
       round(100000 * returned_orders // nullif(completed_orders, 0) * 0.001, 2) AS return_rate_pct
FROM shop_orders
WHERE status = 'completed'
