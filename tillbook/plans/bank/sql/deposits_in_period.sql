SELECT sum(amount) FILTER (transaction_type = 'Deposit') AS total_deposits
FROM bank_transactions
WHERE date_trunc('month', transaction_date) = DATE '2024-01-01'
