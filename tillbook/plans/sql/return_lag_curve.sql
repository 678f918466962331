WITH days AS (
    SELECT date_diff('day', timezone('UTC', order_date), timezone('UTC', return_date))::INT AS days_after_order,
           count(*) AS return_count, coalesce(sum(refund_amount), 0) AS refund_amount
    FROM shop_returns JOIN shop_orders USING (order_id)
    WHERE shop_orders.status = 'completed' AND return_date >= order_date
    GROUP BY ALL
)
SELECT *,
       round(100000 * sum(return_count) OVER so_far // sum(return_count) OVER () * 0.001, 2) AS cumulative_returns_pct,
       round(
           (10000000 * sum(refund_amount) OVER so_far)::HUGEINT
               // nullif((100 * sum(refund_amount) OVER ())::HUGEINT, 0) * 0.001, 2
       ) AS cumulative_refunds_pct
FROM days
WINDOW so_far AS (ORDER BY days_after_order)
