WITH lines AS (
    SELECT item.*, bought.quantity AS bought, bought.order_id IS NOT NULL AS is_own
    FROM shop_return_items item
    JOIN shop_returns USING (return_id)
    LEFT JOIN shop_order_items bought
        ON bought.order_item_id = item.order_item_id AND bought.order_id = shop_returns.order_id
),
excess AS (
    SELECT return_id FROM lines WHERE is_own GROUP BY return_id, order_item_id HAVING sum(quantity) > max(bought)
)
SELECT return_id, order_id, coalesce(counted, 0) AS line_count, coalesce(credited, 0) AS lines_refund,
       coalesce(refund_amount, 0) - lines_refund AS difference, coalesce(strangers, 0) AS foreign_lines,
       coalesce(exceeding, 0) AS excess_items
FROM shop_returns
LEFT JOIN (
    SELECT return_id, count(*) AS counted, sum(refund_amount) AS credited, count(*) FILTER (NOT is_own) AS strangers
    FROM lines GROUP BY ALL
) USING (return_id)
LEFT JOIN (SELECT return_id, count(*) AS exceeding FROM excess GROUP BY ALL) USING (return_id)
WHERE line_count = 0 OR abs(difference) > 0.01 OR foreign_lines > 0 OR excess_items > 0
