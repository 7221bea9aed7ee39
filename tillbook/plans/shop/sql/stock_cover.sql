WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_items
    JOIN shop_orders USING (order_id)
    WHERE quantity > 0 AND order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    GROUP BY ALL
)
SELECT product_id, supplier_id, stock_quantity, coalesce(units, 0) AS units_sold,
    if(stock_quantity < 0, 0, stock_quantity)::DOUBLE * 90 / units AS days_of_cover,
    coalesce(stock_quantity < 10, false) AS low_stock
FROM products
LEFT JOIN sold USING (product_id)
