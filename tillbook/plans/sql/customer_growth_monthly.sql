WITH active AS (SELECT DISTINCT customer_id, month FROM $_purchases),
steps AS (
    SELECT month, lag(month) OVER history AS previous, lead(month) OVER history AS following
    FROM active
    WINDOW history AS (PARTITION BY customer_id ORDER BY month)
),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS this FROM active)
SELECT this AS month,
       count(*) FILTER (month = this) AS active_customers,
       count(*) FILTER (month = this AND previous IS NULL) AS new_customers,
       count(*) FILTER (month = this AND previous = this - INTERVAL 1 MONTH) AS retained_customers,
       count(*) FILTER (month = this AND previous < this - INTERVAL 1 MONTH) AS reactivated_customers,
       count(*) FILTER (month = this - INTERVAL 1 MONTH AND following IS DISTINCT FROM this) AS lapsed_customers
FROM calendar, steps
GROUP BY this
