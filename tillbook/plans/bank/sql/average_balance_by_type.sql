SELECT account_type, sum(balance)::DOUBLE / count(balance) AS average_balance
FROM accounts
GROUP BY ALL
