-- The exact figures that approx_category_overlap estimates.
WITH buyers AS (
    SELECT DISTINCT category_name, customer_id
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id) WHERE status = 'completed' AND customer_id IS NOT NULL
),
sets AS (SELECT category_name AS name, list(customer_id) AS members FROM buyers GROUP BY ALL)
SELECT a.name AS category_a, b.name AS category_b, len(a.members) AS buyers_a, len(b.members) AS buyers_b,
       len(list_intersect(a.members, b.members)) AS shared
FROM sets a JOIN sets b ON a.name < b.name OR a.name IS NOT NULL AND b.name IS NULL
