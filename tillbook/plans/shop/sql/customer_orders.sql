SELECT user_id, order_id, order_date, product_name, quantity,
    (quantity::DECIMAL(20, 0) * products.price)::DECIMAL(38, 2) AS total_amount,
    (quantity::DECIMAL(20, 0) * order_items.price)::DECIMAL(38, 2) AS paid_amount
FROM order_items
JOIN shop_orders USING (order_id)
JOIN products USING (product_id)
WHERE user_id IS NOT NULL
