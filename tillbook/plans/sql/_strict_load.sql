-- The first table from which screening would reject a record is the one at which a strict load fails.
WITH files AS (
    SELECT export_id, table_name, step, count(fate) AS records, count(*) FILTER (fate <> 'loaded') AS faults,
           max(id) AS highest,
           (export_id, table_name || '.csv') IN (SELECT (export_id, file_name) FROM shop_csv_lines) AS present
    FROM (SELECT DISTINCT export_id, table_name, step FROM shop_csv_lines, $_table_names)
    LEFT JOIN $_csv_fates USING (export_id, table_name)
    GROUP BY export_id, table_name, step
),
exports AS (SELECT export_id, bool_and(present) AS whole, min(step) FILTER (faults > 0) AS stop FROM files GROUP BY ALL)
SELECT export_id, table_name,
       CASE WHEN NOT present THEN 'missing'
            WHEN NOT whole OR step > stop THEN 'skipped'
            WHEN step = stop THEN 'failed'
            ELSE 'loaded' END AS outcome,
       records, if(outcome = 'loaded', records, 0) AS loaded_rows,
       if(whole AND stop IS NULL, coalesce(highest, 1), NULL) AS last_id
FROM files JOIN exports USING (export_id)
