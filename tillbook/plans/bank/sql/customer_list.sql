SELECT customer_id, first_name, last_name, email, phone_number, address, join_date
FROM bank_customers
