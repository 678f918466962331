SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS signup_month, count(*) AS accounts,
       count(first_order_date) AS buyers,
       count(*) FILTER (first_order_date <= created_at + INTERVAL 720 HOURS) AS early_buyers,
       round(100000 * buyers // accounts * 0.001, 2) AS conversion_pct,
       round(100000 * early_buyers // accounts * 0.001, 2) AS early_conversion_pct
FROM shop_customers LEFT JOIN $customer_cohorts USING (customer_id)
WHERE created_at IS NOT NULL
GROUP BY signup_month
