SELECT DISTINCT transaction_type, account_id, branch_location
FROM bank_transactions
JOIN accounts USING (account_id)
JOIN branches USING (branch_id)
