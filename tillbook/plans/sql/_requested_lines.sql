-- The items that a request names and that belong to its order, each once.
SELECT return_item_id, order_id, order_item_id, request.quantity, greatest(coalesce(net, 0), 0) AS line_net
FROM shop_return_requests request JOIN $_order_lines USING (order_id, order_item_id)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY return_item_id) = 1
