SELECT cohort_month, month AS active_month, date_diff('month', cohort_month, month)::INT AS month_index,
       count(DISTINCT customer_id) AS active_customers
FROM $_purchases JOIN $customer_cohorts USING (customer_id)
GROUP BY ALL
