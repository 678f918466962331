WITH records AS (
    FROM $_csv_records WHERE export_id IN (SELECT export_id FROM $_strict_load WHERE last_id IS NOT NULL)
),
placed AS (
    SELECT export_id, cells[1] AS order_id, cells[3]::TIMESTAMPTZ AS order_date, cells[4] AS status
    FROM records WHERE table_name = 'orders'
),
paid AS (
    SELECT export_id, cells[2] AS order_id, cells[5]::DECIMAL(14, 2) AS received
    FROM records WHERE table_name = 'payments' AND cells[4] IN ('captured', 'authorized')
),
returned AS (
    SELECT export_id, cells[2] AS order_id, cells[6]::DECIMAL(14, 2) AS refunded
    FROM records WHERE table_name = 'returns'
)
SELECT export_id, date_trunc('month', timezone('UTC', order_date))::DATE AS month,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       round(100000 * cancelled_orders // nullif(count(*), 0) * 0.001, 2) AS cancel_rate_pct,
       sum(CASE WHEN status = 'completed' THEN coalesce(received, 0) - coalesce(refunded, 0) END) AS net_revenue,
       round((1000 * net_revenue)::HUGEINT // nullif(completed_orders, 0) * 0.001, 2) AS aov_net
FROM placed LEFT JOIN paid USING (export_id, order_id) LEFT JOIN returned USING (export_id, order_id)
GROUP BY export_id, month
