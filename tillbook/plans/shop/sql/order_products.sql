SELECT order_id, user_id, product_id, category, product_name
FROM order_items
JOIN shop_orders USING (order_id)
JOIN shop_users USING (user_id)
JOIN products USING (product_id)
