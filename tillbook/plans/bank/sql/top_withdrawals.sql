SELECT transaction_id, account_id, transaction_date, amount, transaction_type, description
FROM bank_transactions
WHERE transaction_type = 'Withdrawal'
QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST, transaction_id) <= 5
