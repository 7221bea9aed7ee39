SELECT branch_name, count(*) AS account_count
FROM accounts
JOIN branches USING (branch_id)
GROUP BY ALL
