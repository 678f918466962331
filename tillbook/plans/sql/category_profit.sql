SELECT category_name, sum(net) AS revenue, sum(cost) AS cogs, revenue - cogs AS gross_profit,
       round((10000000 * gross_profit)::HUGEINT // nullif((100 * revenue)::HUGEINT, 0) * 0.001, 2) AS gross_margin_pct
FROM $_sold_lines
GROUP BY category_name
ORDER BY gross_profit DESC, category_name NULLS LAST
