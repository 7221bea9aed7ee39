WITH RECURSIVE calls AS (
    SELECT r.*, a.balance AS opening,
        row_number() OVER (PARTITION BY r.account_id ORDER BY seq) AS turn,
        CASE
            WHEN transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
                THEN 'bad_type'
            WHEN r.account_id IS NOT NULL AND a.account_id IS NULL THEN 'unknown_account'
        END AS fault,
        transaction_type = 'Withdrawal' AS guarded,
        if(transaction_type = 'Deposit', amount, -amount) AS change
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
)
SELECT seq, turns.account_id, status, balance_after,
    CASE WHEN status = 'accepted' THEN
        (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
        + row_number() OVER (PARTITION BY status ORDER BY seq)
    END AS transaction_id,
    CASE WHEN status = 'accepted' THEN requested_at::DATE END AS transaction_date
FROM turns
JOIN calls USING (seq)
