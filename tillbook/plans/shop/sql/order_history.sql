SELECT user_id, username, order_id, order_date, sum(quantity::DECIMAL(20, 0) * price) AS order_total
FROM order_items
JOIN shop_orders USING (order_id)
JOIN shop_users USING (user_id)
GROUP BY ALL
