WITH points AS (
    SELECT category_id, ln((100 * net)::DOUBLE / (100 * (quantity::BIGINT * list_price))::DOUBLE) AS x,
           ln(quantity) AS y
    FROM $_order_lines
    JOIN shop_orders USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    WHERE status = 'completed' AND quantity > 0 AND list_price > 0 AND net > 0
)
SELECT category_id, count(*) AS line_count,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS elasticity,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_intercept(y, x), min(y)) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY ALL
