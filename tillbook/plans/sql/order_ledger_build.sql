SELECT order_id, customer_id, order_date, status, channel, coalesce(header.shipping_fee, 0) AS shipping_fee,
       coalesce(priced, 0) AS priced_lines, lines - priced_lines AS rejected_lines,
       coalesce(gross, 0) AS items_subtotal, coalesce(discount, 0) AS discount_total,
       greatest(items_subtotal - discount_total + coalesce(header.shipping_fee, 0), 0) AS order_total
FROM $_checkout_headers header
JOIN (SELECT order_id, count(DISTINCT order_item_id) AS lines FROM shop_checkout_lines GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS priced, sum(quantity * unit_price) AS gross, sum(discount_amount) AS discount
    FROM $price_order_lines GROUP BY ALL
) USING (order_id)
