SELECT order_item_id, order_id, order_date, product_id, product_name, category_name, quantity,
       net AS revenue_line, cost AS cogs_line
FROM $_sold_lines
