SELECT account_id, customer_id, account_type, balance, account_status, created_at, branch_id,
    overdraft_limit
FROM accounts
WHERE account_status = 'Inactive' OR balance = 0
