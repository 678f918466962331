WITH spend AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS month_index, sum(net_revenue) AS net
    FROM $_purchases
    JOIN $customer_cohorts USING (customer_id)
    JOIN $order_net_revenue_collapsed USING (order_id)
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS month_index
    FROM $cohort_sizes, (SELECT max(month) AS last_month FROM $_purchases)
)
SELECT cohort_month, month_index::INT AS month_index, cohort_customers, coalesce(net, 0) AS net_revenue,
       sum(net) OVER (PARTITION BY cohort_month ORDER BY grid.month_index) AS cumulative_revenue,
       round((1000 * cumulative_revenue)::HUGEINT // nullif(cohort_customers, 0) * 0.001, 2) AS value_per_customer
FROM grid LEFT JOIN spend USING (cohort_month, month_index)
