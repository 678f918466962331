SELECT export_id, cells[1]::BIGINT AS product_id, cells[2]::BIGINT AS category_id, cells[3] AS sku,
       cells[4] AS product_name, cells[5]::DECIMAL(14, 2) AS unit_cost, cells[6]::DECIMAL(14, 2) AS list_price,
       cells[7]::BOOLEAN AS is_active, cells[8]::TIMESTAMPTZ AS created_at, cells[9]::TIMESTAMPTZ AS updated_at
FROM $_csv_records
WHERE table_name = 'products' AND problem IS NULL
