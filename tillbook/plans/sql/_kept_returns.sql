-- The returns that screening keeps.
FROM (
    FROM shop_returns WHERE COLUMNS(*) IS NOT NULL AND refund_amount >= 0
        AND status IN ('requested', 'approved', 'rejected', 'received', 'refunded')
    QUALIFY return_id = min(return_id) OVER (PARTITION BY order_id)
)
SEMI JOIN (FROM $_kept_orders WHERE status = 'completed') USING (order_id)
