WITH cells AS $_checked_cells
SELECT child.table_name, child.name AS rule, count(child.value) - count(known.value) AS violations
FROM cells child
LEFT JOIN (SELECT DISTINCT table_name, value FROM cells WHERE place = 1) known
    ON known.table_name = child.parent AND known.value = child.value
WHERE child.parent IS NOT NULL
GROUP BY ALL
