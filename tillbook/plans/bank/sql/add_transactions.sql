WITH decided AS (
    SELECT DISTINCT *,
        CASE
            WHEN transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
                THEN 'bad_type'
            WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
                THEN 'unknown_account'
            ELSE 'added'
        END AS status
    FROM posting_requests
)
SELECT seq, status,
    CASE WHEN status = 'added' THEN
        (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
        + row_number() OVER (PARTITION BY status ORDER BY seq)
    END AS transaction_id,
    account_id, transaction_date, amount, transaction_type
FROM decided
