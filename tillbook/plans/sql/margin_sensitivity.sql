WITH categories AS (
    SELECT category_name, sum(net) AS revenue, sum(cost) AS cogs, coalesce(sum(refunded), 0) AS refunds,
           round(revenue * 0.02, 2) AS extra_refunds, revenue - refunds AS kept, kept - extra_refunds AS stressed
    FROM $_sold_lines
    LEFT JOIN (SELECT order_item_id, sum(refund_amount) AS refunded FROM shop_return_items GROUP BY ALL)
        USING (order_item_id)
    GROUP BY category_name
)
SELECT category_name, revenue, cogs, refunds, kept - cogs AS profit,
       round((10000000 * profit)::HUGEINT // nullif((100 * kept)::HUGEINT, 0) * 0.001, 2) AS margin_pct,
       extra_refunds, stressed - cogs AS stressed_profit,
       round((10000000 * stressed_profit)::HUGEINT // nullif((100 * stressed)::HUGEINT, 0) * 0.001, 2)
           AS stressed_margin_pct
FROM categories
