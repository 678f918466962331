SELECT *, order_status IS NOT DISTINCT FROM 'completed' AS accepted
FROM shop_returns LEFT JOIN (SELECT order_id, status AS order_status FROM shop_orders) USING (order_id)
