SELECT transaction_id, account_id, transaction_date, amount, transaction_type, description
FROM bank_transactions
WHERE transaction_date IS NULL OR amount < 0
