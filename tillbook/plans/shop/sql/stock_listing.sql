SELECT product_name, category, stock_quantity
FROM products
