SELECT * FROM $return_eligible_orders
QUALIFY row_number() OVER (ORDER BY md5('42:' || order_id), order_id) <= 6 * count(*) OVER () // 100
