-- The categories that screening keeps.
FROM (
    FROM shop_categories WHERE COLUMNS(*) IS NOT NULL
    QUALIFY category_id = min(category_id) OVER (PARTITION BY category_name)
)
