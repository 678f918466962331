SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id)::INT AS sales_rank,
       product_id, units
FROM (
    SELECT date_trunc('week', timezone('UTC', order_date))::DATE - 7 * weeks_back::INT AS window_start, product_id,
           sum(quantity)::BIGINT AS units
    FROM shop_order_items JOIN shop_orders USING (order_id), range(4) windows(weeks_back)
    WHERE status = 'completed' AND order_date IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
QUALIFY sales_rank <= 20
