SELECT (SELECT count(*) FROM shop_order_items) - count(*) AS orphan_items
FROM shop_order_items SEMI JOIN shop_orders USING (order_id) SEMI JOIN shop_products USING (product_id)
