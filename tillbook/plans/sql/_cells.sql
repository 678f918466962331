-- Every cell of the eight tables as text.
SELECT 'customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'categories', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_categories) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'orders', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'order_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'payments', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_payments) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'returns', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_returns) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'return_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_return_items) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
