WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS a, unnest([product_b, product_a]) AS b
    FROM $product_pairs
    WHERE 20 * together >= baskets_a + baskets_b - together
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM $_baskets
    UNION
    SELECT b, origin FROM reached JOIN links ON a = product_id WHERE origin < b
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
