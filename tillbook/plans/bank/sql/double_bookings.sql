SELECT account_id, transaction_date, amount, transaction_type, description,
    min(transaction_id) AS first_transaction_id,
    max(transaction_id) AS last_transaction_id,
    count(*) AS booking_count,
    sum(amount) - amount AS excess_amount,
    account_id IS NULL OR transaction_date IS NULL OR amount IS NULL AS uncertain
FROM bank_transactions
GROUP BY account_id, transaction_date, amount, transaction_type, description
HAVING booking_count > 1
