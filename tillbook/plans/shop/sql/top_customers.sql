SELECT user_id, username, sum(quantity::DECIMAL(20, 0) * price) AS total_spent
FROM order_items
JOIN shop_orders USING (order_id)
JOIN shop_users USING (user_id)
GROUP BY ALL
ORDER BY total_spent DESC NULLS FIRST, user_id
LIMIT 3
