WITH RECURSIVE calls AS (
    SELECT r.*, a.balance AS opening,
        row_number() OVER (PARTITION BY r.account_id ORDER BY seq) AS turn,
        CASE
            WHEN transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
                THEN 'bad_type'
            WHEN r.account_id IS NOT NULL AND a.account_id IS NULL THEN 'unknown_account'
        END AS fault,
        transaction_type IN ('Withdrawal', 'Transfer', 'Purchase') AS guarded,
        if(transaction_type IS NULL, 0, if(transaction_type = 'Deposit', amount, -amount)) AS change
    FROM (SELECT DISTINCT * FROM posting_requests) AS r
    LEFT JOIN accounts AS a ON a.account_id = r.account_id
),
turns AS (
    SELECT account_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS status,
        opening::DECIMAL(38, 2) AS balance_after
    FROM calls
    WHERE turn = 1
    UNION ALL
    SELECT c.account_id, c.turn, c.seq,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN guarded AND balance_after + change < 0 THEN 'insufficient_funds'
            ELSE 'accepted'
        END,
        if(fault IS NOT NULL OR (guarded AND balance_after + change < 0), 0, change) + balance_after
    FROM turns AS t
    JOIN calls AS c ON c.account_id IS NOT DISTINCT FROM t.account_id AND c.turn = t.turn + 1
),
posted AS (
    SELECT account_id, last(balance_after ORDER BY turn) AS final_balance,
        count(*) FILTER (status = 'accepted') AS accepted,
        count(*) FILTER (status <> 'accepted') AS refused
    FROM turns
    GROUP BY ALL
),
limits AS (
    SELECT account_id, seq AS limit_seq, trunc(new_limit)::INTEGER AS new_limit
    FROM bank_changes
    WHERE request_type = 'set_overdraft'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
),
history AS (
    SELECT account_id, count(*) AS booked
    FROM bank_transactions
    GROUP BY ALL
)
SELECT account_id, coalesce(account_status, 'Active') AS account_status,
    if(limit_seq IS NULL, overdraft_limit, new_limit) AS overdraft_limit,
    balance AS opening_balance,
    if(accepted IS NULL, balance, final_balance) AS closing_balance,
    coalesce(accepted, 0) AS accepted_count,
    coalesce(refused, 0) AS refused_count,
    coalesce(booked, 0) + coalesce(accepted, 0) AS transaction_count
FROM accounts
LEFT JOIN posted USING (account_id)
LEFT JOIN limits USING (account_id)
LEFT JOIN history USING (account_id)
