WITH merged AS $orders_merge
SELECT * FROM (WITH shop_orders AS (FROM merged) FROM $kpi_monthly)
