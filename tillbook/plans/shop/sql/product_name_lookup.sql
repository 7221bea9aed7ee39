SELECT *
FROM products
WHERE product_name IN (SELECT product_name FROM shop_requests WHERE request_type = 'add_product')
