-- The line that speaks for each checkout.
SELECT * FROM shop_checkout_lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
