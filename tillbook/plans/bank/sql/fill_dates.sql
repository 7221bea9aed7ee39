SELECT * REPLACE (coalesce(transaction_date, DATE '2025-02-01') AS transaction_date)
FROM bank_transactions
