SELECT order_id, pay_method AS method, coalesce(pay_status, 'captured') AS status,
       CASE WHEN pay_status = 'failed' THEN 0 ELSE order_total END AS paid_amount,
       order_date + to_microseconds(pay_delay_seconds::BIGINT * 1000000) AS paid_at,
       CASE WHEN pay_status = 'failed' THEN NULL ELSE printf('TXN-%010d', order_id) END AS provider_txn_id
FROM $_checkout_headers header
JOIN (SELECT order_id, order_total FROM $order_ledger_build) USING (order_id)
WHERE header.status = 'completed'
