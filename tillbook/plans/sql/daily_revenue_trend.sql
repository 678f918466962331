WITH sales AS (
    SELECT timezone('UTC', order_date)::DATE AS sold_on, customer_id, net_revenue AS net
    FROM $order_net_revenue_collapsed
    WHERE status = 'completed' AND order_date IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS day FROM sales)
SELECT day, count(*) FILTER (sold_on = day) AS completed_orders,
       coalesce(sum(net) FILTER (sold_on = day), 0) AS net_revenue,
       coalesce(sum(net) FILTER (sold_on >= day - 6), 0) AS net_revenue_7d,
       count(DISTINCT customer_id) AS customers_30d
FROM calendar LEFT JOIN sales ON sold_on BETWEEN day - 29 AND day
GROUP BY day
