SELECT category, sum(quantity::DECIMAL(20, 0) * order_items.price) AS total_sales
FROM order_items
JOIN products USING (product_id)
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST, category NULLS LAST
LIMIT 1
