WITH applied AS (
    SELECT change.*, if(stored.order_id IS NULL, 'inserted', 'updated') AS origin
    FROM $_latest_changes change LEFT JOIN shop_orders stored USING (order_id)
    WHERE stored.updated_at IS NULL OR stored.updated_at <= change.updated_at
)
SELECT *, 'kept' AS origin FROM shop_orders ANTI JOIN applied USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, received_at) FROM applied WHERE op <> 'delete'
