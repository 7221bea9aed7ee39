WITH limits AS (
    SELECT account_id, seq, trunc(new_limit)::INTEGER AS new_limit
    FROM bank_changes
    WHERE request_type = 'set_overdraft'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
)
SELECT accounts.* REPLACE (if(seq IS NULL, overdraft_limit, new_limit) AS overdraft_limit)
FROM accounts
LEFT JOIN limits USING (account_id)
