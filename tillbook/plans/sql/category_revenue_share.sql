SELECT category_name, revenue,
       round((10000000 * revenue)::HUGEINT // nullif((100 * whole)::HUGEINT, 0) * 0.001, 2) AS revenue_share_pct
FROM (SELECT *, sum(revenue) OVER () AS whole FROM $category_profit)
