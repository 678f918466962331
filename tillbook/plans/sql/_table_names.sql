-- The eight tables in the order of loading.
SELECT unnest(names) AS table_name, generate_subscripts(names, 1) AS step
FROM (
    SELECT ['customers', 'categories', 'products', 'orders', 'order_items', 'payments', 'returns', 'return_items']
) tables(names)
