SELECT DISTINCT account_id, transaction_date,
    count(*) OVER thirty_days AS large_withdrawals,
    sum(amount) OVER thirty_days AS total_amount
FROM bank_transactions
SEMI JOIN accounts USING (account_id)
WHERE transaction_type = 'Withdrawal' AND amount > 500 AND transaction_date IS NOT NULL
WINDOW thirty_days AS (
    PARTITION BY account_id
    ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
QUALIFY large_withdrawals > 3
