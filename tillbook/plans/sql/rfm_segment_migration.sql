WITH all_orders AS (FROM shop_orders),
earlier AS (WITH shop_orders AS (FROM all_orders WHERE order_date < '2025-07-01 00:00:00Z') FROM $rfm_segments),
later AS (WITH shop_orders AS (FROM all_orders WHERE order_date < '2026-01-01 00:00:00Z') FROM $rfm_segments)
SELECT coalesce(earlier.segment, 'None') AS from_segment, later.segment AS to_segment, count(*) AS customers
FROM later LEFT JOIN earlier USING (customer_id)
GROUP BY ALL
