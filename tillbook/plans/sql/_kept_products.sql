-- The products that screening keeps.
FROM (
    FROM shop_products WHERE COLUMNS(*) IS NOT NULL AND least(unit_cost, list_price) >= 0
    QUALIFY product_id = min(product_id) OVER (PARTITION BY sku)
)
SEMI JOIN $_kept_categories USING (category_id)
