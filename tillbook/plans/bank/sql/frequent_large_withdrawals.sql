SELECT account_id,
    count(*) FILTER (transaction_type = 'Withdrawal' AND amount > 500) AS large_withdrawals
FROM bank_transactions
SEMI JOIN accounts USING (account_id)
GROUP BY ALL
HAVING large_withdrawals > 3
