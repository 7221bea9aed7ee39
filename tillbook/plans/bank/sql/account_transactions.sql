SELECT transaction_id, account_id, transaction_date, amount, transaction_type, description
FROM bank_transactions
WHERE account_id = 1
