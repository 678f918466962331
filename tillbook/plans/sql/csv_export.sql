SELECT * FROM shop_customers
