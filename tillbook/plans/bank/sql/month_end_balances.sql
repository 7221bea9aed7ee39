WITH months AS (
    SELECT account_id,
        unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
            AS statement_month
    FROM accounts
),
movements AS (
    SELECT account_id, date_trunc('month', transaction_date) AS booked_in,
        if(transaction_type = 'Deposit', amount, 0) AS inflow,
        if(transaction_type IN ('Withdrawal', 'Transfer', 'Purchase'), amount, 0) AS outflow
    FROM bank_transactions
)
SELECT account_id, statement_month,
    coalesce(sum(inflow - outflow) FILTER (booked_in < statement_month), 0) AS opening_balance,
    coalesce(sum(inflow) FILTER (booked_in = statement_month), 0) AS money_in,
    coalesce(sum(outflow) FILTER (booked_in = statement_month), 0) AS money_out,
    coalesce(sum(inflow - outflow) FILTER (booked_in <= statement_month), 0) AS closing_balance
FROM months
LEFT JOIN movements USING (account_id)
GROUP BY account_id, statement_month
