-- The customers that screening keeps.
FROM (
    FROM shop_customers WHERE COLUMNS(*) IS NOT NULL QUALIFY customer_id = min(customer_id) OVER (PARTITION BY email)
)
