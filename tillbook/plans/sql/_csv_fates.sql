-- What screening does with each CSV record.
WITH RECURSIVE records AS $_csv_records,
valid_fields AS (
    FROM $_csv_fields
    SEMI JOIN (FROM records WHERE problem IS NULL AND NOT is_invalid) USING (export_id, table_name, line_no)
),
duplicates AS (
    SELECT export_id, table_name, line_no FROM valid_fields WHERE is_unique
    QUALIFY line_no > min(line_no) OVER (PARTITION BY export_id, table_name, name, value)
),
candidates AS (FROM valid_fields ANTI JOIN duplicates USING (export_id, table_name, line_no)),
lineage AS (
    SELECT child.export_id, child.table_name, child.line_no, child.parent, elder.line_no AS parent_line
    FROM candidates child
    LEFT JOIN (FROM candidates WHERE place = 1) elder
        ON elder.export_id = child.export_id AND elder.table_name = child.parent AND elder.value = child.value
    WHERE child.parent IS NOT NULL
),
gated AS (
    SELECT lineage.export_id, lineage.table_name, lineage.line_no
    FROM lineage
    JOIN records ON (records.export_id, records.table_name, records.line_no) = (lineage.export_id, parent, parent_line)
    WHERE lineage.table_name = 'returns' AND cells[4] <> 'completed'
),
lost(export_id, table_name, line_no, fate) AS (
    (
        SELECT export_id, table_name, line_no, 'orphaned' FROM lineage WHERE parent_line IS NULL
        UNION
        SELECT *, 'refused' FROM gated
    )
    UNION
    SELECT lineage.export_id, lineage.table_name, lineage.line_no, 'orphaned'
    FROM lineage
    JOIN lost ON (lost.export_id, lost.table_name, lost.line_no) = (lineage.export_id, parent, parent_line)
),
rejected AS (
    SELECT export_id, table_name, line_no,
           arg_min(fate, list_position(['duplicate', 'orphaned', 'refused'], fate)) AS why
    FROM (FROM lost UNION ALL SELECT *, 'duplicate' FROM duplicates)
    GROUP BY ALL
)
SELECT export_id, table_name,
       CASE WHEN problem IS NOT NULL THEN 'malformed' WHEN is_invalid THEN 'invalid' ELSE coalesce(why, 'loaded') END
           AS fate,
       cells[1]::BIGINT AS id
FROM records LEFT JOIN rejected USING (export_id, table_name, line_no)
