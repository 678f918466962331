-- One row per field of every CSV record. value is the typed value as text; it is null if the field doesn't fit.
WITH records AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
           array_to_string(fields, ',') = line_text AS well_quoted
    FROM shop_csv_lines
    WHERE line_no <> 1
),
texts AS (
    SELECT * EXCLUDE (fields), well_quoted AND len(fields) = width AS well_shaped,
           CASE WHEN starts_with(fields[place], '"') THEN replace(fields[place][2:-2], '""', '"')
                ELSE nullif(fields[place], '') END AS text
    FROM records JOIN $_column_rules ON file_name = table_name || '.csv'
)
SELECT *,
       CASE WHEN kind = 'text' THEN text
            WHEN kind = 'id' AND regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT)::VARCHAR
            WHEN kind = 'count' AND regexp_full_match(text, '-?\d+') THEN try_cast(text AS INT)::VARCHAR
            WHEN kind = 'money' AND regexp_full_match(text, '-?\d+(\.\d+)?')
                AND abs(try_cast(text AS DECIMAL(38, 2))) < 1000000000000 THEN text::DECIMAL(38, 2)::VARCHAR
            WHEN kind = 'flag' AND lower(text) IN ('true', 'false') THEN lower(text)
            WHEN kind = 'time'
                AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?[+-]\d\d:[0-5]\d')
                THEN (try_cast(text[:-7] || 'Z' AS TIMESTAMPTZ) - try_cast(ltrim(text[-6:], '+') AS INTERVAL))::VARCHAR
       END AS value
FROM texts
