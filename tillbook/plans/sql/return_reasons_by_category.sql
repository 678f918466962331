SELECT *, round(100000 * return_count // nullif(sum(return_count) OVER (PARTITION BY category_name), 0) * 0.001, 2)
              AS share_pct
FROM (
    SELECT category_name, coalesce(nullif(lower(trim(shop_returns.reason, ' ')), ''), 'unknown') AS reason,
           count(DISTINCT return_id) AS return_count, coalesce(sum(item.quantity), 0)::BIGINT AS units,
           coalesce(sum(item.refund_amount), 0) AS refund_amount
    FROM shop_return_items item
    JOIN shop_returns USING (return_id)
    JOIN shop_order_items USING (order_item_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    GROUP BY ALL
)
