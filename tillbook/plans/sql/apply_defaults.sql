SELECT order_id, customer_id, order_date, status, channel, shipping_fee,
       0::DECIMAL(14, 2) AS items_subtotal, 0::DECIMAL(14, 2) AS discount_total, 0::DECIMAL(14, 2) AS order_total,
       created_at, TIMESTAMPTZ '2026-01-01 00:00:00Z' AS updated_at
FROM $_checkout_headers
