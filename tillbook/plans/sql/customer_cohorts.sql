SELECT customer_id, min(order_date) AS first_order_date, min(month) AS cohort_month,
       count(*) OVER (PARTITION BY min(month)) AS cohort_customers
FROM $_purchases
GROUP BY customer_id
