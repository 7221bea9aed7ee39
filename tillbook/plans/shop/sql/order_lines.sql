SELECT order_id, order_date, user_id, username, product_id, product_name, quantity,
    order_items.price,
    (quantity::DECIMAL(20, 0) * order_items.price)::DECIMAL(38, 2) AS total_amount
FROM order_items
JOIN shop_orders USING (order_id)
JOIN shop_users USING (user_id)
JOIN products USING (product_id)
