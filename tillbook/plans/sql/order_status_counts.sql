SELECT count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'cancelled') AS cancelled
FROM shop_orders
