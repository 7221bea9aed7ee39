SELECT * REPLACE (coalesce(account_status, 'Active') AS account_status)
FROM accounts
