SELECT table_name, name AS rule,
       count(*) FILTER (try_cast(value AS DECIMAL(14, 2)) < if(kind = 'count', 1, 0)) AS violations
FROM $_checked_cells WHERE kind IN ('money', 'count') GROUP BY ALL
UNION ALL
SELECT 'order_items', 'discount_within_line', count(*) FILTER (net < 0) FROM $_order_lines
