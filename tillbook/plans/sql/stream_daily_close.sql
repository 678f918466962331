SELECT day, count(*) FILTER (timely) AS closed_orders, coalesce(sum(sales) FILTER (timely), 0) AS closed_sales,
       count(*) FILTER (NOT timely) AS late_orders, coalesce(sum(sales) FILTER (NOT timely), 0) AS late_sales
FROM (
    SELECT timezone('UTC', order_date)::DATE AS day, if(status = 'completed', order_total, 0) AS sales,
           (timezone('UTC', created_at) < day + INTERVAL 72 HOURS) IS TRUE AS timely
    FROM shop_orders
)
GROUP BY day
