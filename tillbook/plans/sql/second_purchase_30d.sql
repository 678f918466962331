WITH firsts AS (
    SELECT month, epoch_us(lead(order_date) OVER history) - epoch_us(order_date) AS gap
    FROM $_purchases
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
    QUALIFY row_number() OVER history = 1
)
SELECT month AS cohort_month, count(*) AS customers, count(gap) AS repeaters,
       count(*) FILTER (gap <= 720 * 3600000000) AS within_30d,
       round(100000 * within_30d // nullif(customers, 0) * 0.001, 2) AS within_30d_pct,
       list_sort(list(gap // 86400000000) FILTER (gap IS NOT NULL))[(repeaters + 1) // 2]::INT AS median_gap_days
FROM firsts
GROUP BY month
