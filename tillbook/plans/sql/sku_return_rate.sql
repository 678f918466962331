SELECT *, rank() OVER (PARTITION BY category_id ORDER BY return_rate_pct DESC) AS category_rank
FROM (
    SELECT product_id, sku, category_id, sum(quantity)::BIGINT AS units_sold,
           coalesce(sum(sent_back), 0)::BIGINT AS units_returned, coalesce(sum(refunded), 0) AS refund_amount,
           round(100000 * units_returned // nullif(units_sold, 0) * 0.001, 2) AS return_rate_pct
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_products USING (product_id)
    LEFT JOIN (
        SELECT order_item_id, sum(quantity) AS sent_back, sum(refund_amount) AS refunded
        FROM shop_return_items WHERE quantity > 0 GROUP BY ALL
    ) USING (order_item_id)
    WHERE status = 'completed' AND quantity > 0
    GROUP BY product_id, sku, category_id
)
