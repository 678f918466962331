-- The last change of each order.
SELECT * FROM shop_order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
