SELECT account_id,
    sum(if(transaction_type = 'Credit', amount, -amount)) AS balance,
    sum(if(transaction_type = 'Deposit', amount, -amount)) AS deposit_balance
FROM accounts
LEFT JOIN bank_transactions USING (account_id)
GROUP BY account_id
