WITH movements AS (
    SELECT account_id, transaction_date AS day,
        sum(if(transaction_type = 'Deposit', amount, -amount)) AS net
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
        AND amount IS NOT NULL AND transaction_date <= DATE '2025-02-01'
    GROUP BY ALL
),
calendar AS (
    SELECT account_id, unnest(generate_series(min(day), DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS day
    FROM movements
    GROUP BY account_id
),
closings AS (
    SELECT account_id, day, sum(net) OVER (PARTITION BY account_id ORDER BY day) AS closing
    FROM calendar
    LEFT JOIN movements USING (account_id, day)
),
overdrawn AS (
    SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INTEGER AS spell
    FROM closings
    JOIN accounts USING (account_id)
    WHERE closing < 0
)
SELECT account_id, min(day) AS start_date, max(day) AS end_date,
    max(day) = DATE '2025-02-01' AS ongoing,
    count(*)::INTEGER AS days_overdrawn,
    min(closing) AS lowest_balance,
    (count(*) FILTER (closing < -greatest(overdraft_limit, 0)))::INTEGER AS days_over_limit
FROM overdrawn
GROUP BY account_id, spell
