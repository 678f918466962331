WITH second_months AS (FROM $cohort_retention WHERE month_index = 1),
observed AS (FROM $customer_cohorts WHERE cohort_month < (SELECT max(month) FROM $_purchases))
SELECT round((1000 * sum(retention_pct))::HUGEINT // nullif(count(*), 0) * 0.001, 2) AS avg_retention_pct,
       round(100000 * coalesce(sum(active_customers), 0) // nullif((SELECT count(*) FROM observed), 0) * 0.001, 2)
           AS pooled_retention_pct
FROM second_months
