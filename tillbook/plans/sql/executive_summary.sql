WITH leader AS (FROM $category_profit ORDER BY gross_profit DESC, category_name NULLS LAST LIMIT 1)
SELECT net_revenue, gross_profit,
       (SELECT return_rate_pct FROM $overall_return_rate) AS return_rate_pct,
       (SELECT category_name FROM leader) AS top_category,
       (SELECT gross_margin_pct FROM leader) AS top_category_margin_pct,
       (SELECT revenue_share_pct FROM $category_revenue_share
        WHERE category_name IS NOT DISTINCT FROM (SELECT category_name FROM leader)) AS top_category_share_pct,
       (SELECT avg_retention_pct FROM $month1_retention) AS month1_retention_pct
FROM $financial_totals
