SELECT account_id, account_type, balance, account_status, first_name, last_name
FROM accounts
JOIN bank_customers USING (customer_id)
