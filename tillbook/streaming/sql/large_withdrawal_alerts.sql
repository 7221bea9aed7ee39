SELECT account_id, date_trunc('month', transaction_date)::DATE AS alert_month,
    count(*) AS large_withdrawals,
    sum(amount) AS total_amount,
    list(transaction_date ORDER BY transaction_date)[4] AS alert_date
FROM bank_transactions
SEMI JOIN accounts USING (account_id)
WHERE transaction_type = 'Withdrawal' AND amount > 500 AND transaction_date IS NOT NULL
GROUP BY account_id, alert_month
HAVING large_withdrawals > 3
