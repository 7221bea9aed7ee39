WITH unmatched (table_name, column_name, row_key, missing_key) AS (
    SELECT 'accounts', 'customer_id', account_id, customer_id
    FROM accounts ANTI JOIN bank_customers USING (customer_id)
    UNION ALL
    SELECT 'accounts', 'branch_id', account_id, branch_id
    FROM accounts ANTI JOIN branches USING (branch_id)
    UNION ALL
    SELECT 'bank_transactions', 'account_id', transaction_id, account_id
    FROM bank_transactions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'products', 'supplier_id', product_id, supplier_id
    FROM products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'shop_orders', 'user_id', order_id, user_id
    FROM shop_orders ANTI JOIN shop_users USING (user_id)
    UNION ALL
    SELECT 'order_items', 'order_id', order_item_id, order_id
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', order_item_id, product_id
    FROM order_items ANTI JOIN products USING (product_id)
)
SELECT *
FROM unmatched
WHERE missing_key IS NOT NULL
