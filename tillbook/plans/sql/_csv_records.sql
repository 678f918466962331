-- One row per CSV record, with its values by position and whether it is malformed or breaks a rule on its own.
SELECT export_id, table_name, file_name, line_no, line_text, list(value ORDER BY place) AS cells,
       arg_min(name, place) FILTER (well_shaped AND text IS NOT NULL AND value IS NULL) AS column_name,
       CASE WHEN NOT bool_and(well_shaped) THEN 'shape' WHEN column_name IS NOT NULL THEN 'type' END AS problem,
       coalesce(
           bool_or(
               is_required AND value IS NULL
               OR NOT list_contains(allowed, value)
               OR kind IN ('money', 'count') AND try_cast(value AS DECIMAL(14, 2)) < if(kind = 'count', 1, 0)
           )
           OR table_name = 'order_items' AND try_cast(cells[6] AS DECIMAL(14, 2))
               > try_cast(cells[4] AS BIGINT) * try_cast(cells[5] AS DECIMAL(14, 2)),
           false
       ) AS is_invalid
FROM $_csv_fields
GROUP BY export_id, table_name, file_name, line_no, line_text
