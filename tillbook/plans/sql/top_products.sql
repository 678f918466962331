SELECT product_id, product_name, category_name, sum(quantity)::BIGINT AS units_sold, sum(net) AS revenue,
       sum(net - cost) AS gross_profit
FROM $_sold_lines
GROUP BY ALL
ORDER BY gross_profit DESC, product_id
LIMIT 20
