WITH corrections AS (
    SELECT transaction_id, seq, new_amount
    FROM bank_changes
    WHERE request_type = 'amend_transaction' AND requested_at < TIMESTAMP '2025-01-16 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
),
postings AS (
    SELECT DISTINCT *
    FROM posting_requests
    WHERE coalesce(transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase'), true)
        AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
        AND requested_at < TIMESTAMP '2025-01-16 00:00:00'
),
replayed AS (
    SELECT transaction_id, account_id, transaction_date,
        if(seq IS NULL OR account_id IS NULL, amount, new_amount) AS amount,
        transaction_type, description
    FROM bank_transactions
    LEFT JOIN corrections USING (transaction_id)
    UNION ALL
    SELECT (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
            + row_number() OVER (ORDER BY seq),
        account_id, transaction_date, amount, transaction_type, description
    FROM postings
)
SELECT *
FROM replayed
