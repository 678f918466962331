WITH claims AS (
    SELECT shop_returns.order_id AS owner_id, shop_order_items.order_id AS bought_in
    FROM shop_return_items
    LEFT JOIN shop_returns USING (return_id)
    LEFT JOIN shop_order_items USING (order_item_id)
),
judged AS (
    SELECT order_id AS asked,
           CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'missing'
                WHEN order_id IN (SELECT bought_in FROM claims WHERE owner_id IS DISTINCT FROM bought_in) THEN 'blocked'
                ELSE 'deleted' END AS outcome
    FROM $_latest_changes
    WHERE op = 'delete'
)
SELECT asked AS order_id, outcome,
       (SELECT count(*) FROM shop_order_items WHERE order_id = gone) AS items_removed,
       (SELECT count(*) FROM shop_payments WHERE order_id = gone) AS payments_removed,
       (SELECT count(*) FROM shop_returns WHERE order_id = gone) AS returns_removed,
       (SELECT count(*) FROM claims WHERE owner_id = gone) AS return_items_removed
FROM (SELECT *, if(outcome = 'deleted', asked, NULL) AS gone FROM judged)
