-- Users, suppliers and products have unique keys, and lines that share a key are copies.
WITH product_rows AS (
    SELECT product_id AS id,
        if(products.supplier_id IS DISTINCT FROM s.supplier_id, 'no_parent', 'loaded') AS outcome
    FROM products
    LEFT JOIN suppliers AS s ON s.supplier_id = products.supplier_id
),
order_rows AS (
    SELECT order_id AS id,
        CASE
            WHEN order_id IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY order_id, o.user_id, order_date) > 1 THEN 'repeat'
            WHEN count(*) OVER (PARTITION BY order_id, o.user_id, order_date)
                < count(*) OVER (PARTITION BY order_id) THEN 'key_conflict'
            WHEN o.user_id IS DISTINCT FROM u.user_id THEN 'no_parent'
            ELSE 'loaded'
        END AS outcome
    FROM shop_orders AS o
    LEFT JOIN shop_users AS u ON u.user_id = o.user_id
),
line_rows AS (
    SELECT order_item_id AS id,
        CASE
            WHEN row_number() OVER (PARTITION BY order_item_id) > 1 THEN 'repeat'
            WHEN order_id IS DISTINCT FROM o.id OR product_id IS DISTINCT FROM p.id THEN 'no_parent'
            ELSE 'loaded'
        END AS outcome
    FROM order_items
    LEFT JOIN order_rows AS o ON o.id = order_id AND o.outcome = 'loaded'
    LEFT JOIN product_rows AS p ON p.id = product_id AND p.outcome = 'loaded'
)
SELECT table_name, outcome, count(*) AS row_count, min(id) AS min_key, max(id) AS max_key
FROM (
    SELECT 'shop_users' AS table_name, user_id AS id, 'loaded' AS outcome FROM shop_users
    UNION ALL SELECT 'suppliers', supplier_id, 'loaded' FROM suppliers
    UNION ALL SELECT 'products', * FROM product_rows
    UNION ALL SELECT 'shop_orders', * FROM order_rows
    UNION ALL SELECT 'order_items', * FROM line_rows
)
GROUP BY ALL
