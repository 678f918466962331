WITH merged AS (
    SELECT * REPLACE (coalesce(person_id, customer_id) AS customer_id)
    FROM shop_orders LEFT JOIN $customer_identity_clusters USING (customer_id)
)
SELECT * FROM (WITH shop_orders AS (FROM merged) FROM $cohort_retention)
