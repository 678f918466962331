SELECT cohort_month, month_index, cohort_customers, active_customers,
       round(100000 * active_customers // nullif(cohort_customers, 0) * 0.001, 2) AS retention_pct
FROM $cohort_activity JOIN $cohort_sizes USING (cohort_month)
WHERE month_index <= 6
ORDER BY ALL
