-- Completed orders with a customer and a date.
SELECT *, timezone('UTC', order_date)::DATE AS day, date_trunc('month', day)::DATE AS month
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
