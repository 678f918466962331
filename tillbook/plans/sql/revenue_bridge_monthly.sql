SELECT month, line_revenue, shipping, line_revenue + shipping - collected AS uncollected, collected, refunds,
       collected - refunds AS net_revenue
FROM (
    SELECT date_trunc('month', timezone('UTC', balance.order_date))::DATE AS month,
           coalesce(sum(goods), 0) AS line_revenue, coalesce(sum(shipping_fee), 0) AS shipping,
           sum(paid_amount) AS collected, sum(refund_amount) AS refunds
    FROM $order_net_revenue_collapsed balance
    JOIN shop_orders USING (order_id)
    LEFT JOIN (SELECT order_id, sum(net) AS goods FROM $_order_lines GROUP BY ALL) USING (order_id)
    WHERE balance.status = 'completed'
    GROUP BY ALL
)
