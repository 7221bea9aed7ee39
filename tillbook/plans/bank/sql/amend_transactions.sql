WITH corrections AS (
    SELECT transaction_id, seq, new_amount
    FROM bank_changes
    WHERE request_type = 'amend_transaction'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
SELECT transaction_id, account_id, transaction_date,
    if(seq IS NULL OR account_id IS NULL, amount, new_amount) AS amount,
    transaction_type, description
FROM bank_transactions
LEFT JOIN corrections USING (transaction_id)
