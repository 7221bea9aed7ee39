WITH held AS (
    SELECT branch_id, branch_name, branch_location, count(account_id) AS account_count,
        count(DISTINCT customer_id) AS customer_count, coalesce(sum(balance), 0) AS total_balance
    FROM branches
    LEFT JOIN accounts USING (branch_id)
    GROUP BY ALL
),
activity AS (
    SELECT branch_id, count(transaction_id) AS total_transactions,
        coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0) AS total_deposits,
        coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal'), 0) AS total_withdrawals
    FROM branches
    LEFT JOIN accounts USING (branch_id)
    LEFT JOIN bank_transactions USING (account_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total_transactions DESC) AS activity_rank
FROM held
JOIN activity USING (branch_id)
