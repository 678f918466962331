WITH RECURSIVE members AS $_baskets,
found(order_id, product_ids, baskets) AS (
    SELECT order_id, [product_id], 0::BIGINT FROM members
    UNION ALL
    SELECT found.order_id, list_append(product_ids, product_id),
           count(*) OVER (PARTITION BY product_ids, product_id) AS n
    FROM found JOIN members ON members.order_id = found.order_id AND product_id > product_ids[-1]
    QUALIFY n >= 10 AND 10000 * n >= (SELECT count(DISTINCT order_id) FROM members)
)
SELECT DISTINCT product_ids, len(product_ids)::INT AS set_size, baskets FROM found WHERE len(product_ids) > 1
