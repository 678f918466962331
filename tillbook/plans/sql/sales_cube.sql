SELECT grouping(month, channel, category_name)::INT AS rolled_up, month, channel, category_name,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(net) AS revenue, sum(net - cost) AS gross_profit
FROM $_sold_lines
GROUP BY CUBE (month, channel, category_name)
HAVING count(*) > 0
