SELECT count(*) FILTER (refund_amount - paid_amount > 0.01) AS refund_overpaid
FROM (SELECT DISTINCT * FROM shop_payments) JOIN shop_returns USING (order_id)
