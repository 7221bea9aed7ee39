SELECT count(*) AS total_customers
FROM (SELECT DISTINCT customer_id FROM bank_customers)
