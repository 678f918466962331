WITH events(order_id, entry_at, kind, source_id, worth) AS (
    SELECT order_id, paid_at, 'earn', payment_id, floor(paid_amount)::BIGINT FROM $_settled_payments
    UNION ALL SELECT order_id, return_date, 'refund', return_id, floor(refund_amount)::BIGINT FROM shop_returns
),
entries AS (
    SELECT customer_id, entry_at, kind, source_id, if(kind = 'earn', worth, -worth) AS asked,
           row_number() OVER in_turn AS entry_no,
           list(asked) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM events JOIN shop_orders USING (order_id)
    WHERE status = 'completed' AND customer_id IS NOT NULL AND entry_at IS NOT NULL AND worth >= 1
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY entry_at, kind, source_id)
),
opened AS (
    SELECT *, coalesce(list_reduce(earlier, lambda held, step: greatest(held + step, 0), 0), 0) AS opening FROM entries
)
SELECT customer_id, entry_no, entry_at, kind, source_id, greatest(asked, -opening) AS points,
       opening + points AS balance
FROM opened
