WITH records AS (
    SELECT customer_id AS record_id, first_name, last_name,
        min(customer_id) OVER (PARTITION BY first_name, last_name) AS kept_id
    FROM bank_customers
)
SELECT kept_id AS customer_id, first_name, last_name,
    count(DISTINCT record_id) AS record_count,
    count(account_id) AS account_count,
    count(account_id) FILTER (record_id <> kept_id) AS moved_accounts,
    coalesce(sum(balance), 0) AS total_balance
FROM records
LEFT JOIN accounts ON accounts.customer_id = record_id
GROUP BY kept_id, first_name, last_name
