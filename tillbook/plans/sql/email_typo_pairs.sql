-- DuckDB's levenshtein counts bytes, of which a code point has up to four. So it only proposes pairs, and each of those
-- is then walked through code point by code point.
WITH RECURSIVE addresses AS (
    SELECT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           min(customer_id) AS id, count(*) AS accounts
    FROM shop_customers WHERE email <> '' GROUP BY address
),
walks(customer_a, customer_b, accounts_a, accounts_b, rest_a, rest_b, edits) AS (
    SELECT a.id, b.id, a.accounts, b.accounts, a.address, b.address, 0
    FROM addresses a JOIN addresses b ON a.id < b.id AND abs(length(a.address) - length(b.address)) <= 2
    WHERE levenshtein(a.address, b.address) <= 8
    UNION
    SELECT customer_a, customer_b, accounts_a, accounts_b, substr(rest_a, 1 + step_a), substr(rest_b, 1 + step_b),
           edits + (left(rest_a, step_a) <> left(rest_b, step_b))::INT AS spent
    FROM walks, (VALUES (1, 1), (1, 0), (0, 1)) steps(step_a, step_b)
    WHERE spent <= 2
)
SELECT customer_a, customer_b, min(edits) AS distance, accounts_a, accounts_b
FROM walks WHERE rest_a = '' AND rest_b = '' GROUP BY ALL
