WITH lines AS (
    SELECT order_date, quantity::DECIMAL(20, 0) * price AS revenue
    FROM order_items
    JOIN shop_orders USING (order_id)
)
SELECT DISTINCT order_date,
    sum(revenue) OVER (PARTITION BY order_date) AS daily_sales,
    sum(revenue) OVER (ORDER BY order_date NULLS LAST) AS running_total
FROM lines
