SELECT table_name, name AS rule, count(value) - count(DISTINCT value) AS violations
FROM $_checked_cells WHERE is_unique GROUP BY ALL
