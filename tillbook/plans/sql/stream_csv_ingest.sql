SELECT export_id, cells[1]::BIGINT AS order_item_id, cells[2]::BIGINT AS order_id, cells[3]::BIGINT AS product_id,
       cells[4]::INT AS quantity, cells[5]::DECIMAL(14, 2) AS unit_price, cells[6]::DECIMAL(14, 2) AS discount_amount,
       cells[7]::TIMESTAMPTZ AS created_at
FROM $_csv_records
WHERE table_name = 'order_items' AND problem IS NULL AND NOT is_invalid
