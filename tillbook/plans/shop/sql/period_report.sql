WITH valued AS (
    SELECT order_id, unnest(['catalog', 'line']) AS price_basis,
        quantity::DECIMAL(20, 0) * unnest([products.price, order_items.price]) AS line_value
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    WHERE year(order_date) = 2024
)
SELECT price_basis, DATE '2025-02-01' AS report_date,
    sum(line_value) AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    sum(line_value)::DOUBLE / count(line_value) AS average_order_value,
    sum(line_value)::DOUBLE / count(DISTINCT order_id) AS sales_per_order
FROM valued
GROUP BY price_basis
