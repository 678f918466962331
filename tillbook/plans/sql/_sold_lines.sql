-- Catalogued lines of completed orders whose revenue and cost are known.
SELECT line.*, customer_id, order_date, date_trunc('month', timezone('UTC', order_date))::DATE AS month, channel,
       product_name, category_name, quantity::BIGINT * unit_cost AS cost
FROM $_order_lines line
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
JOIN shop_orders USING (order_id)
WHERE status = 'completed' AND net IS NOT NULL AND unit_cost IS NOT NULL
