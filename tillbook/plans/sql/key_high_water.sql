SELECT table_name, count(is_cell) AS row_count, coalesce(max(try_cast(value AS BIGINT)), 1) AS last_id,
       last_id + 1 AS next_id
FROM $_checked_cells WHERE place = 1 GROUP BY table_name
