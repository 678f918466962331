SELECT channel, completed_orders,
       round((1000 * net)::HUGEINT // nullif(completed_orders, 0) * 0.001, 2) AS avg_order_value_net,
       round(100000 * cancelled // nullif(entries, 0) * 0.001, 2) AS cancel_rate_pct
FROM (
    SELECT channel, count(*) AS entries,
           count(*) FILTER (status = 'completed') AS completed_orders,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           sum(CASE WHEN status = 'completed' THEN net_revenue END) AS net
    FROM $order_net_revenue
    GROUP BY ALL
)
ORDER BY completed_orders DESC, channel NULLS FIRST
