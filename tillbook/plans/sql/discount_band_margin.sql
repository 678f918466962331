SELECT category_name,
       (SELECT min(band) FROM range(0, 105, 5) bands(band) WHERE 100 * discount_amount <= band * gross)::INT
           AS band_pct,
       count(*) AS line_count, sum(discount_amount) AS discount, sum(net) AS revenue, sum(net - cost) AS gross_profit,
       round((10000000 * gross_profit)::HUGEINT // nullif((100 * revenue)::HUGEINT, 0) * 0.001, 2) AS gross_margin_pct
FROM $_sold_lines
WHERE gross > 0 AND discount_amount BETWEEN 0 AND gross
GROUP BY category_name, band_pct
