SELECT month, completed_orders, cancelled_orders,
       round(100000 * cancelled_orders // nullif(entries, 0) * 0.001, 2) AS cancel_rate_pct,
       net AS net_revenue,
       round((1000 * net)::HUGEINT // nullif(completed_orders, 0) * 0.001, 2) AS aov_net
FROM (
    SELECT date_trunc('month', timezone('UTC', order_date))::DATE AS month, count(*) AS entries,
           count(*) FILTER (status = 'completed') AS completed_orders,
           count(*) FILTER (status = 'cancelled') AS cancelled_orders,
           sum(CASE WHEN status = 'completed' THEN net_revenue END) AS net
    FROM $order_net_revenue
    GROUP BY ALL
)
ORDER BY month NULLS LAST
