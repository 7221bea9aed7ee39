WITH sold AS (
    SELECT product_id, sum(quantity::DECIMAL(20, 0) * price) AS revenue
    FROM order_items
    GROUP BY ALL
)
SELECT product_name, category,
    rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS FIRST) AS sales_rank
FROM sold
JOIN products USING (product_id)
