-- One row per column of the eight tables, with its type and the rules that apply to it.
WITH headers(table_name, header) AS (VALUES
    ('customers', 'customer_id full_name email city created_at updated_at'),
    ('categories', 'category_id category_name created_at'),
    ('products', 'product_id category_id sku product_name unit_cost list_price is_active created_at updated_at'),
    ('orders', 'order_id customer_id order_date status channel shipping_fee items_subtotal discount_total '
               || 'order_total created_at updated_at'),
    ('order_items', 'order_item_id order_id product_id quantity unit_price discount_amount created_at'),
    ('payments', 'payment_id order_id method status paid_amount paid_at provider_txn_id created_at'),
    ('returns', 'return_id order_id status return_date reason refund_amount created_at'),
    ('return_items', 'return_item_id return_id order_item_id quantity refund_amount')
),
listed AS (
    SELECT table_name, unnest(split(header, ' ')) AS name, generate_subscripts(split(header, ' '), 1) AS place,
           len(split(header, ' ')) AS width
    FROM headers
)
SELECT *,
       CASE WHEN name = 'provider_txn_id' THEN 'text'
            WHEN ends_with(name, '_id') THEN 'id'
            WHEN name = 'quantity' THEN 'count'
            WHEN name = 'is_active' THEN 'flag'
            WHEN regexp_full_match(name, '.*_(at|date)') THEN 'time'
            WHEN regexp_full_match(name, '.*(cost|price|fee|total|amount)') THEN 'money'
            ELSE 'text' END AS kind,
       name <> 'provider_txn_id' AS is_required,
       place = 1 OR name IN ('email', 'category_name', 'sku') OR (table_name, name) = ('returns', 'order_id')
           AS is_unique,
       (SELECT parent.table_name FROM listed parent WHERE parent.name = own.name AND parent.place = 1 AND own.place > 1)
           AS parent,
       CASE table_name || '.' || name
           WHEN 'orders.status' THEN ['completed', 'cancelled']
           WHEN 'orders.channel' THEN ['web', 'app']
           WHEN 'payments.method' THEN ['cod', 'card', 'wallet']
           WHEN 'payments.status' THEN ['authorized', 'captured', 'failed', 'refunded']
           WHEN 'returns.status' THEN ['requested', 'approved', 'rejected', 'received', 'refunded']
       END AS allowed
FROM listed own
