WITH changes AS (
    SELECT order_id, change.updated_at AS changed_at,
           {moment: change.updated_at, id: change_id, state: if(op = 'delete', 'deleted', change.status)} AS event
    FROM shop_order_changes change LEFT JOIN shop_orders stored USING (order_id)
    WHERE stored.updated_at IS NULL OR stored.updated_at <= change.updated_at
),
latest AS (
    SELECT return_id, order_id, max(event) FILTER (changed_at <= return_date) AS by_then, max(event) AS by_now
    FROM shop_returns LEFT JOIN changes USING (order_id)
    GROUP BY ALL
)
SELECT return_id, order_id,
       if(by_then IS NULL, status, by_then.state) AS status_then,
       if(by_now IS NULL, status, by_now.state) AS status_now,
       CASE WHEN status_then = 'completed' THEN if(status_now = 'completed', 'valid', 'revoked')
            ELSE if(status_now = 'completed', 'premature', 'invalid') END AS verdict
FROM latest LEFT JOIN shop_orders USING (order_id)
