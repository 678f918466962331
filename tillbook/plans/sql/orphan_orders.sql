SELECT count(*) AS orphan_orders FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
