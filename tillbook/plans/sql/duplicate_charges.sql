WITH numbered AS (
    SELECT order_id, payment_id, paid_amount, sum(paid_amount) OVER (PARTITION BY order_id) - order_total AS excess,
           row_number() OVER (PARTITION BY order_id, paid_amount ORDER BY payment_id) - 1 AS repeat
    FROM $_settled_payments JOIN shop_orders USING (order_id)
    WHERE shop_orders.status = 'completed'
)
SELECT order_id, paid_amount, count(*) AS charges, max(payment_id) AS last_payment_id,
       count(*) FILTER (repeat > 0 AND repeat * paid_amount <= excess) AS surplus_charges,
       surplus_charges * paid_amount AS surplus_amount
FROM numbered
WHERE paid_amount > 0
GROUP BY order_id, paid_amount
HAVING surplus_charges > 0
