SELECT customer_id, first_name, last_name,
    sum(if(transaction_type = 'Deposit', amount, 0)) AS total_deposits,
    sum(if(transaction_type = 'Withdrawal', amount, 0)) AS total_withdrawals
FROM bank_transactions
JOIN accounts USING (account_id)
JOIN bank_customers USING (customer_id)
GROUP BY ALL
