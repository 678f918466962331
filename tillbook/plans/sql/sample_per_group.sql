SELECT order_item_id, order_id, product_id, quantity,
       row_number() OVER (PARTITION BY order_id ORDER BY md5('42:' || order_item_id), order_item_id)::INT AS pick
FROM shop_order_items
WHERE order_id IS NOT NULL
QUALIFY pick <= 3
