SELECT *
FROM products
WHERE stock_quantity > 0
