SELECT product_id, revenue, revenue_rank,
       round((10000000 * so_far)::HUGEINT // nullif((100 * whole)::HUGEINT, 0) * 0.001, 2) AS cumulative_share_pct,
       CASE WHEN 100 * (so_far - revenue) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS whole
    FROM (SELECT product_id, sum(net) AS revenue FROM $_sold_lines GROUP BY ALL HAVING revenue > 0)
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
