SELECT table_name, name AS rule, count(is_cell) - count(value) AS violations
FROM $_checked_cells WHERE is_required GROUP BY ALL
