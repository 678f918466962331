SELECT export_id, table_name, count(fate) AS records,
       count(*) FILTER (fate = 'malformed') AS malformed, count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'duplicate') AS duplicate, count(*) FILTER (fate = 'orphaned') AS orphaned,
       count(*) FILTER (fate = 'refused') AS refused, count(*) FILTER (fate = 'loaded') AS loaded
FROM (SELECT DISTINCT export_id, table_name FROM shop_csv_lines, $_table_names)
LEFT JOIN $_csv_fates USING (export_id, table_name)
GROUP BY ALL
