WITH ledger AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS statement_month,
        CASE
            WHEN transaction_type = 'Deposit' THEN 1
            WHEN transaction_type IN ('Withdrawal', 'Transfer', 'Purchase') THEN -1
        END AS direction
    FROM bank_transactions
    WHERE account_id IS NOT NULL
),
trail AS (
    SELECT seq, transaction_id, new_amount,
        if(row_number() OVER own = 1, amount, lag(new_amount) OVER own) AS old_amount
    FROM (
        SELECT DISTINCT seq, transaction_id, new_amount
        FROM bank_changes
        WHERE request_type = 'amend_transaction'
    )
    JOIN ledger USING (transaction_id)
    WINDOW own AS (PARTITION BY transaction_id ORDER BY seq)
),
corrected AS (
    SELECT transaction_id, count(*) AS updates, sum(old_amount) AS audited,
        arg_max_null(new_amount, seq) AS last_amount
    FROM trail
    GROUP BY transaction_id
)
SELECT account_id, statement_month,
    count(updates) AS corrected_transactions,
    sum(updates)::BIGINT AS audit_rows,
    coalesce(sum(audited), 0) AS audited_total,
    coalesce(sum(direction * amount), 0) AS net_before,
    coalesce(sum(direction * if(updates IS NULL, amount, last_amount)), 0) AS net_after
FROM ledger
LEFT JOIN corrected USING (transaction_id)
GROUP BY account_id, statement_month
HAVING corrected_transactions > 0
