WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM $_baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       (SELECT count(DISTINCT order_id) FROM members) * count(*) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
