SELECT branch_name, count(*) AS total_transactions
FROM bank_transactions
JOIN accounts USING (account_id)
JOIN branches USING (branch_id)
GROUP BY ALL
ORDER BY total_transactions DESC, branch_name NULLS FIRST
LIMIT 1
