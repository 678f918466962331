SELECT order_item_id, order_id, product_id, quantity,
       round(list_price::DECIMAL(20, 2) * price_factor, 2) AS unit_price,
       least(round(quantity * unit_price * discount_rate, 2), quantity * unit_price) AS discount_amount,
       recorded AS created_at
FROM (SELECT DISTINCT * FROM shop_checkout_lines)
JOIN shop_products USING (product_id)
JOIN (SELECT order_id, created_at AS recorded FROM $_checkout_headers) USING (order_id)
WHERE quantity > 0 AND price_factor >= 0 AND discount_rate >= 0 AND list_price >= 0
