SELECT sum(balance)::DECIMAL(38, 2) AS total_balance
FROM accounts
