WITH calls AS (
    SELECT DISTINCT seq, product_id, product_name, category, price, stock_quantity, supplier_id,
        supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers) AS supplied
    FROM shop_requests
    WHERE request_type = 'add_product'
)
SELECT seq,
    CASE
        WHEN product_id IS NULL THEN 'missing_id'
        WHEN NOT supplied THEN 'unknown_supplier'
        WHEN product_id IN (SELECT product_id FROM products)
            OR seq > min(seq) OVER (PARTITION BY product_id, supplied) THEN 'id_taken'
        ELSE 'added'
    END AS status,
    * EXCLUDE (seq, supplied)
FROM calls
