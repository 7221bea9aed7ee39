WITH cells AS (
    SELECT 'branches' AS table_name, branch_id AS row_key, column_name, cell
    FROM branches UNPIVOT (
        cell FOR column_name IN (branch_name, branch_location, branch_manager, contact_number)
    )
    UNION ALL
    SELECT 'bank_customers', customer_id, column_name, cell
    FROM bank_customers UNPIVOT (
        cell FOR column_name IN (first_name, last_name, email, phone_number)
    )
    UNION ALL
    SELECT 'accounts', account_id, column_name, cell
    FROM accounts UNPIVOT (cell FOR column_name IN (account_type, account_status))
    UNION ALL
    SELECT 'bank_transactions', transaction_id, 'transaction_type', transaction_type
    FROM bank_transactions
),
rules (column_name, max_length, allowed) AS (
    VALUES
        ('branch_name', 100, NULL),
        ('branch_location', 200, NULL),
        ('branch_manager', 100, NULL),
        ('contact_number', 20, NULL),
        ('first_name', 50, NULL),
        ('last_name', 50, NULL),
        ('email', 100, NULL),
        ('phone_number', 15, NULL),
        ('account_type', 20, ['Savings', 'Checking', 'Credit']),
        ('account_status', 10, ['Active', 'Inactive']),
        ('transaction_type', 10, ['Deposit', 'Withdrawal', 'Transfer', 'Purchase'])
)
SELECT table_name, column_name, 'too_long' AS rule, row_key
FROM cells
JOIN rules USING (column_name)
WHERE length(cell) > max_length
UNION ALL
SELECT table_name, column_name, 'not_listed', row_key
FROM cells
JOIN rules USING (column_name)
WHERE NOT list_contains(allowed, cell)
