-- Each column with its cells. A column of an empty table has one row in which is_cell is null.
SELECT * FROM $_column_rules LEFT JOIN (SELECT *, true AS is_cell FROM $_cells) USING (table_name, name)
