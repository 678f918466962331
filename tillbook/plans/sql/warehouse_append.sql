WITH lines AS $price_order_lines,
paid AS (
    SELECT *, (SELECT coalesce(max(payment_id), 1) FROM shop_payments) + row_number() OVER (ORDER BY order_id) AS id
    FROM $derive_payments
),
faulty_orders AS (
    SELECT order_id FROM $_kept_orders
    UNION SELECT order_id FROM lines WHERE unit_price >= 1e12
    UNION SELECT order_id FROM lines SEMI JOIN $_kept_order_items USING (order_item_id)
    UNION SELECT order_id FROM lines ANTI JOIN $_kept_products USING (product_id)
    UNION SELECT order_id FROM paid
        WHERE (paid_at IS NOT NULL AND method IN ('cod', 'card', 'wallet')
               AND status IN ('authorized', 'captured', 'failed', 'refunded')) IS NOT TRUE
),
placed AS (
    SELECT order_id,
           order_id NOT IN (FROM faulty_orders) AND customer_id IN (SELECT customer_id FROM $_kept_customers)
               AND order_date IS NOT NULL AND status IN ('completed', 'cancelled') AND channel IN ('web', 'app')
               AND shipping_fee >= 0 AND greatest(items_subtotal, order_total) < 1e12 AS taken
    FROM $order_ledger_build
),
sent_back AS $allocate_refunds,
refunds AS (FROM $cap_refunds JOIN $assign_ids USING (order_id)),
faulty_returns AS (
    SELECT order_id FROM $_kept_returns
    UNION SELECT order_id FROM refunds SEMI JOIN $_kept_returns USING (return_id)
    UNION SELECT order_id FROM refunds WHERE return_date IS NULL OR reason IS NULL
    UNION SELECT order_id FROM refunds QUALIFY count(*) OVER (PARTITION BY return_id) > 1
    UNION SELECT order_id FROM sent_back WHERE (quantity > 0) IS NOT TRUE
    UNION SELECT order_id FROM sent_back SEMI JOIN $_kept_return_items USING (return_item_id)
    UNION SELECT order_id FROM sent_back ANTI JOIN $_kept_order_items USING (order_item_id)
),
booked(table_name, id, taken) AS (
    SELECT 'orders', order_id, taken FROM placed
    UNION ALL SELECT 'order_items', order_item_id, taken FROM lines JOIN placed USING (order_id)
    UNION ALL SELECT 'payments', id, taken FROM paid JOIN placed USING (order_id)
    UNION ALL SELECT 'returns', return_id, order_id NOT IN (FROM faulty_returns) FROM refunds
    UNION ALL SELECT 'return_items', return_item_id, order_id NOT IN (FROM faulty_returns) FROM sent_back
),
starting(table_name, starting_rows, highest) AS (
    SELECT 'orders', count(*), max(order_id) FROM $_kept_orders
    UNION ALL SELECT 'order_items', count(*), max(order_item_id) FROM $_kept_order_items
    UNION ALL SELECT 'payments', count(*), max(payment_id) FROM $_kept_payments
    UNION ALL SELECT 'returns', count(*), max(return_id) FROM $_kept_returns
    UNION ALL SELECT 'return_items', count(*), max(return_item_id) FROM $_kept_return_items
)
SELECT table_name, starting_rows, count(id) FILTER (taken) AS appended_rows, count(id) - appended_rows AS refused_rows,
       starting_rows + appended_rows AS stored_rows, coalesce(greatest(highest, max(id) FILTER (taken)), 1) AS last_id
FROM starting LEFT JOIN booked USING (table_name)
GROUP BY table_name, starting_rows, highest
