SELECT 'branches' AS table_name, 'branch_name' AS column_name, branch_id AS row_key
FROM branches
WHERE branch_name IS NULL
UNION ALL
SELECT 'branches', 'branch_location', branch_id
FROM branches
WHERE branch_location IS NULL
UNION ALL
SELECT 'bank_transactions', 'account_id', transaction_id
FROM bank_transactions
WHERE account_id IS NULL
