-- The distinct products of each completed order.
SELECT DISTINCT order_id, product_id FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE status = 'completed' AND product_id IS NOT NULL
