SELECT table_name, name AS rule, count(*) FILTER (NOT list_contains(allowed, value)) AS violations
FROM $_checked_cells WHERE allowed IS NOT NULL GROUP BY ALL
