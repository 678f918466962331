WITH RECURSIVE folded AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS(['email', 'full_name', 'city']), ' ')), '') FROM shop_customers
),
matches(a, b) AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) FROM folded WHERE email IS NOT NULL
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY full_name, city)
    FROM folded WHERE full_name IS NOT NULL AND city IS NOT NULL
),
links AS (SELECT a, b FROM matches UNION SELECT b, a FROM matches),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached
GROUP BY customer_id
