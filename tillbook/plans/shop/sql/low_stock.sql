SELECT * EXCLUDE (category, price, supplier_id)
FROM products
WHERE stock_quantity < 10
