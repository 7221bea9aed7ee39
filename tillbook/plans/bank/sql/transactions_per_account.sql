SELECT account_id, count(*) AS total_transactions
FROM bank_transactions
GROUP BY ALL
