SELECT (SELECT coalesce(sum(net_revenue), 0) FROM $order_net_revenue WHERE status = 'completed') AS net_revenue,
       coalesce(sum(net), 0) AS line_revenue, coalesce(sum(net - cost), 0) AS gross_profit,
       round((10000000 * gross_profit)::HUGEINT // nullif((100 * line_revenue)::HUGEINT, 0) * 0.001, 2)
           AS gross_margin_pct
FROM $_sold_lines
