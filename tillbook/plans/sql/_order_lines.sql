-- Order items with their value before and after the discount.
SELECT *, quantity::BIGINT * unit_price AS gross, gross - discount_amount AS net FROM shop_order_items
