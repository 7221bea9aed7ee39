SELECT *
FROM bank_customers
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY customer_id) = 1
