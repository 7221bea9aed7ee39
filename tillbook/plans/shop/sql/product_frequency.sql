SELECT product_id, product_name, count(*) AS order_count
FROM order_items
JOIN products USING (product_id)
GROUP BY ALL
