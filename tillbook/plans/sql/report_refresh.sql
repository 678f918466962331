SELECT report, row_count, coalesce(control_total, 0) AS control_total
FROM (
    SELECT 'kpi_monthly', count(*), sum(net_revenue) FROM $kpi_monthly
    UNION ALL SELECT 'channel_performance', count(*), sum(completed_orders)::BIGINT FROM $channel_performance
    UNION ALL SELECT 'category_profit', count(*), sum(gross_profit) FROM $category_profit
    UNION ALL SELECT 'top_products', count(*), sum(gross_profit) FROM $top_products
    UNION ALL SELECT 'category_return_rate', count(*), sum(returned_orders)::BIGINT FROM $category_return_rate
    UNION ALL SELECT 'rfm_summary', count(*), sum(customers)::BIGINT FROM $rfm_summary
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_customers)::BIGINT FROM $cohort_retention
    UNION ALL
    SELECT 'data_quality_checks', count(*), sum(orphan_orders + orphan_items + bad_returns + refund_overpaid)::BIGINT
    FROM $data_quality_checks
) reports(report, row_count, control_total)
