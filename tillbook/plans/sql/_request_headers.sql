-- The row that speaks for each return request.
SELECT * FROM shop_return_requests QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY return_item_id) = 1
