WITH effects AS (
    SELECT account_id, transaction_id,
        CASE
            WHEN transaction_type = 'Deposit' THEN amount
            WHEN transaction_type IN ('Withdrawal', 'Transfer', 'Purchase') THEN -amount
        END AS effect
    FROM bank_transactions
),
compared AS (
    SELECT account_id, balance AS stored_balance, coalesce(sum(effect), 0) AS ledger_balance,
        count(transaction_id) - count(effect) AS unbooked_count
    FROM accounts
    LEFT JOIN effects USING (account_id)
    GROUP BY ALL
)
SELECT account_id, stored_balance, ledger_balance, stored_balance - ledger_balance AS difference,
    unbooked_count,
    CASE
        WHEN stored_balance IS NULL THEN 'no_balance'
        WHEN stored_balance = ledger_balance THEN 'matched'
        ELSE 'mismatched'
    END AS status
FROM compared
