WITH marked AS (
    SELECT *, order_date > lag(order_date) OVER by_time + INTERVAL 30 MINUTES AS after_a_pause
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY order_date)
),
placed AS (
    SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM marked
)
SELECT customer_id, min(order_date) AS first_order_at, max(order_date) AS last_order_at, count(*) AS order_count,
       count(*) FILTER (status = 'completed') AS completed_orders,
       coalesce(sum(order_total) FILTER (status = 'completed'), 0) AS completed_total
FROM placed GROUP BY customer_id, session
