SELECT order_id, (SELECT count(*) FROM shop_order_items item WHERE item.order_id = stored.order_id) AS line_count,
       stored.items_subtotal, stored.discount_total, stored.order_total, fresh.items_subtotal AS expected_subtotal,
       fresh.discount_total AS expected_discount, fresh.order_total AS expected_total
FROM shop_orders stored JOIN $order_totals fresh USING (order_id)
WHERE stored.items_subtotal IS DISTINCT FROM fresh.items_subtotal
   OR stored.discount_total IS DISTINCT FROM fresh.discount_total
   OR stored.order_total IS DISTINCT FROM fresh.order_total
