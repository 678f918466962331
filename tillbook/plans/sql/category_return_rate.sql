SELECT category_name,
       count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM shop_returns)) AS returned_orders,
       count(DISTINCT order_id) AS completed_orders,
       round(100000 * returned_orders // nullif(completed_orders, 0) * 0.001, 2) AS return_rate_pct
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
GROUP BY category_name
ORDER BY return_rate_pct DESC, category_name NULLS LAST
