-- Times may have nine decimals here. No outcome depends on how they are rounded, so the last three are dropped.
WITH shop_csv_lines AS (
    SELECT * REPLACE (regexp_replace(line_text, '(:\d\d\.\d{6})\d{1,3}([+-]\d\d:)', '\1\2', 'g') AS line_text)
    FROM shop_csv_lines
)
FROM $_strict_load
