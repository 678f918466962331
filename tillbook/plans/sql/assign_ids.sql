WITH in_use AS (SELECT return_id FROM shop_returns UNION ALL SELECT return_id FROM shop_return_requests)
SELECT order_id,
       coalesce(
           header.return_id,
           (SELECT coalesce(max(return_id), 1) FROM in_use)
               + row_number() OVER (PARTITION BY header.return_id IS NULL ORDER BY order_id)
       ) AS return_id,
       header.return_id IS NULL AS assigned
FROM $_request_headers header
