SELECT supplier_id, name AS supplier_name,
    sum(quantity::DECIMAL(20, 0) * order_items.price) AS total_sales
FROM order_items
JOIN products USING (product_id)
JOIN suppliers USING (supplier_id)
GROUP BY ALL
