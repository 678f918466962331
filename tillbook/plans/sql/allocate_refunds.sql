WITH shares AS (
    SELECT line.*, refund_amount AS return_refund,
           round(
               CASE WHEN selected_net > 0
                    THEN (1000 * refund_amount)::HUGEINT * (100 * line_net)::HUGEINT // (100 * selected_net)::HUGEINT
                    ELSE (1000 * refund_amount)::HUGEINT // selected_lines END * 0.001, 2
           ) AS share
    FROM $_requested_lines line JOIN $cap_refunds USING (order_id)
)
SELECT * EXCLUDE (share),
       CASE WHEN order_item_id = max(order_item_id) OVER request
            THEN greatest(return_refund - (sum(share) OVER request - share), 0)
            ELSE share END::DECIMAL(14, 2) AS refund_amount
FROM shares
WINDOW request AS (PARTITION BY order_id)
