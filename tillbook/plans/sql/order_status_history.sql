WITH events AS (
    FROM (
        SELECT order_id, status AS state, updated_at, NULL AS change_id FROM shop_orders WHERE updated_at IS NOT NULL
        UNION ALL
        SELECT order_id, if(op = 'delete', 'deleted', status), updated_at, change_id FROM shop_order_changes
    )
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
),
starts AS (
    FROM events
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1 OR state IS DISTINCT FROM lag(state) OVER history
)
SELECT order_id, row_number() OVER periods::INT AS version, state, updated_at AS valid_from,
       lead(updated_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY updated_at)
