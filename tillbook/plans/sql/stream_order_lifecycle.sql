WITH paid AS (
    SELECT order_id, min(paid_at) AS paid_at
    FROM shop_orders JOIN $_settled_payments USING (order_id)
    WHERE shop_orders.status = 'completed' AND paid_at BETWEEN order_date AND order_date + INTERVAL 24 HOURS
    GROUP BY order_id
),
returned AS (
    SELECT order_id, return_date AS returned_at, refund_amount
    FROM shop_orders JOIN paid USING (order_id) JOIN shop_returns USING (order_id)
    WHERE return_date BETWEEN paid_at AND order_date + INTERVAL 480 HOURS
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY return_date, return_id) = 1
)
SELECT order_id,
       CASE WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed' WHEN paid_at IS NULL THEN 'unpaid'
            WHEN returned_at IS NOT NULL THEN 'returned' ELSE 'kept' END AS state,
       paid_at, returned_at, refund_amount,
       CASE state WHEN 'not_completed' THEN order_date WHEN 'unpaid' THEN order_date + INTERVAL 24 HOURS
                  WHEN 'returned' THEN returned_at ELSE order_date + INTERVAL 480 HOURS END AS finished_at
FROM shop_orders LEFT JOIN paid USING (order_id) LEFT JOIN returned USING (order_id)
WHERE order_date IS NOT NULL
