SELECT order_id, 'refunded' AS status, order_date + to_hours(24 * delay_days::BIGINT) AS return_date, reason,
       paid_amount, selected_lines, selected_net,
       round(
           greatest(least(
               paid_amount::DECIMAL(20, 2) * coalesce(refund_share, 0),
               CASE WHEN selected_net > 0 THEN selected_net::DECIMAL(32, 2) END,
               paid_amount
           ), 0), 2
       )::DECIMAL(14, 2) AS refund_amount
FROM $_request_headers
JOIN $return_eligible_orders USING (order_id)
JOIN (SELECT order_id, count(*) AS selected_lines, sum(line_net) AS selected_net FROM $_requested_lines GROUP BY ALL)
    USING (order_id)
ANTI JOIN shop_returns USING (order_id)
