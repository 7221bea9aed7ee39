WITH spend AS (
    SELECT user_id, sum(quantity::DECIMAL(20, 0) * price) AS total_spend
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_users USING (user_id)
    GROUP BY ALL
)
SELECT *
FROM spend
QUALIFY total_spend * count(total_spend) OVER () > sum(total_spend) OVER ()
