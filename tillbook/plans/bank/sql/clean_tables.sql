SELECT 'accounts' AS table_name, account_id AS row_key, 'fill_status' AS fix, 'Active' AS new_value
FROM accounts
WHERE account_status IS NULL
UNION ALL
SELECT 'bank_transactions', transaction_id, 'fill_date', '2025-02-01'
FROM bank_transactions
WHERE transaction_date IS NULL
UNION ALL
SELECT 'bank_customers', customer_id, 'remove_duplicate', (min(customer_id) OVER name)::VARCHAR
FROM bank_customers
WINDOW name AS (PARTITION BY first_name, last_name)
QUALIFY customer_id > min(customer_id) OVER name
