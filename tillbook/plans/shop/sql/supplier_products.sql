SELECT supplier_id, name AS supplier_name, product_id, product_name
FROM products
JOIN suppliers USING (supplier_id)
