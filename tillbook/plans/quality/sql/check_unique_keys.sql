WITH held (table_name, column_name, key_value) AS (
    SELECT 'bank_customers', 'email', email FROM bank_customers
    UNION ALL
    SELECT 'branches', 'branch_id', branch_id::VARCHAR FROM branches
    UNION ALL
    SELECT 'bank_customers', 'customer_id', customer_id::VARCHAR FROM bank_customers
    UNION ALL
    SELECT 'accounts', 'account_id', account_id::VARCHAR FROM accounts
    UNION ALL
    SELECT 'bank_transactions', 'transaction_id', transaction_id::VARCHAR FROM bank_transactions
    UNION ALL
    SELECT 'shop_users', 'user_id', user_id::VARCHAR FROM shop_users
    UNION ALL
    SELECT 'suppliers', 'supplier_id', supplier_id::VARCHAR FROM suppliers
    UNION ALL
    SELECT 'products', 'product_id', product_id::VARCHAR FROM products
    UNION ALL
    SELECT 'shop_orders', 'order_id', order_id::VARCHAR FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_item_id', order_item_id::VARCHAR FROM order_items
)
SELECT table_name, column_name, key_value, count(*) AS row_count
FROM held
GROUP BY table_name, column_name, key_value
HAVING row_count > 1 OR (key_value IS NULL AND column_name <> 'email')
