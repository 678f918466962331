WITH rates AS (
    SELECT category_name, date_trunc('month', timezone('UTC', order_date))::DATE AS month,
           count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM shop_returns)) AS returned_orders,
           count(DISTINCT order_id) AS completed_orders
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    JOIN shop_orders USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY category_name, month
),
compared AS (
    SELECT this.*, sum(earlier.returned_orders) AS returned_before, sum(earlier.completed_orders) AS completed_before
    FROM rates this
    LEFT JOIN rates earlier
        ON earlier.category_name IS NOT DISTINCT FROM this.category_name
        AND date_diff('month', earlier.month, this.month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT category_name, month, returned_orders, completed_orders,
       round(100000 * returned_orders // completed_orders * 0.001, 2) AS return_rate_pct,
       round(100000 * returned_before // completed_before * 0.001, 2) AS baseline_pct,
       coalesce(
           returned_orders / completed_orders - returned_before / completed_before
               > 3 * sqrt(pooled * (1 - pooled) * (1 / completed_orders + 1 / completed_before)),
           false
       ) AS alert
FROM (SELECT *, (returned_orders + returned_before) / (completed_orders + completed_before) AS pooled FROM compared)
