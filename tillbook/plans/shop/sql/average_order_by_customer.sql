WITH totals AS (
    SELECT order_id, sum(quantity::DECIMAL(20, 0) * price) AS revenue
    FROM order_items
    GROUP BY ALL
)
SELECT user_id, username, sum(revenue)::DOUBLE / count(revenue) AS average_order_amount
FROM totals
JOIN shop_orders USING (order_id)
JOIN shop_users USING (user_id)
GROUP BY ALL
