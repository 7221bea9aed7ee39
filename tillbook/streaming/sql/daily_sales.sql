WITH days AS (
    SELECT order_date, count(*) AS line_count,
        coalesce(sum(quantity::DECIMAL(20, 0) * price), 0) AS daily_sales
    FROM (SELECT DISTINCT * FROM order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(daily_sales) OVER (ORDER BY order_date) AS running_total
FROM days
