SELECT branch_location, count(*) AS total_transactions
FROM bank_transactions
JOIN accounts USING (account_id)
JOIN branches USING (branch_id)
GROUP BY ALL
