WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS sales_month,
        coalesce(sum(quantity::DECIMAL(20, 0) * order_items.price), 0) AS total_sales,
        count(DISTINCT order_id) AS order_count
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT m.*, e.total_sales AS earlier, date_diff('month', e.sales_month, m.sales_month) AS ago
    FROM months AS m
    JOIN months AS e ON e.category IS NOT DISTINCT FROM m.category
)
SELECT category, sales_month, total_sales, order_count,
    sum(earlier) FILTER (ago BETWEEN 0 AND 2) AS three_month_sales,
    total_sales::DOUBLE / max(earlier::DOUBLE) FILTER (ago = 1 AND earlier > 0) - 1 AS month_growth,
    total_sales::DOUBLE / max(earlier::DOUBLE) FILTER (ago = 12 AND earlier > 0) - 1 AS year_growth
FROM looking_back
GROUP BY category, sales_month, total_sales, order_count
