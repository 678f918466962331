WITH listed AS (SELECT order_id FROM shop_orders SEMI JOIN shop_return_requests USING (order_id)),
copied_returns AS (FROM shop_returns SEMI JOIN listed USING (order_id)),
copied_return_items AS (FROM shop_return_items SEMI JOIN copied_returns USING (return_id)),
copied_items AS (
    SELECT *, order_id IN (FROM listed) AS is_owned FROM shop_order_items
    WHERE order_id IN (FROM listed) OR order_item_id IN (SELECT order_item_id FROM copied_return_items)
),
copied_orders AS (
    SELECT *, order_id IN (FROM listed) AS is_listed FROM shop_orders
    WHERE order_id IN (FROM listed) OR order_id IN (SELECT order_id FROM copied_items)
),
copied_products AS (FROM shop_products SEMI JOIN copied_items USING (product_id)),
copied(table_name, row_id, role) AS (
    SELECT 'orders', order_id, if(is_listed, 'listed', 'parent') FROM copied_orders
    UNION ALL SELECT 'order_items', order_item_id, if(is_owned, 'owned', 'parent') FROM copied_items
    UNION ALL SELECT 'payments', payment_id, 'owned' FROM shop_payments SEMI JOIN listed USING (order_id)
    UNION ALL SELECT 'returns', return_id, 'owned' FROM copied_returns
    UNION ALL SELECT 'return_items', return_item_id, 'owned' FROM copied_return_items
    UNION ALL SELECT 'customers', customer_id, 'parent' FROM shop_customers SEMI JOIN copied_orders USING (customer_id)
    UNION ALL SELECT 'products', product_id, 'parent' FROM copied_products
    UNION ALL SELECT 'categories', category_id, 'parent'
        FROM shop_categories SEMI JOIN copied_products USING (category_id)
)
SELECT *, count(*) AS row_count FROM copied GROUP BY ALL
