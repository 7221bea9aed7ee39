SELECT product_name, category
FROM products
ANTI JOIN order_items USING (product_id)
WHERE (SELECT count(*) = count(lines.product_id) FROM order_items AS lines)
