SELECT table_name, count(is_cell) FILTER (place = 1) AS row_count, count(is_cell) - count(value) AS null_values,
       coalesce(sum(length(value)) FILTER (kind = 'text'), 0)::BIGINT AS text_chars,
       coalesce(sum(if(kind = 'money', value, NULL)::DECIMAL(14, 2)), 0) AS money_total,
       if(table_name = 'orders', count(*) FILTER (name = 'status' AND value = 'completed'), NULL) AS completed_orders,
       if(table_name = 'orders', count(*) FILTER (name = 'status' AND value = 'cancelled'), NULL) AS cancelled_orders
FROM $_checked_cells
GROUP BY table_name
