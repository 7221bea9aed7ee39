WITH branch_rows AS (
    SELECT branch_id AS id,
        CASE
            WHEN branch_name IS NULL OR branch_location IS NULL THEN 'missing_value'
            WHEN length(branch_name) > 100 OR length(branch_location) > 200
                OR length(branch_manager) > 100 OR length(contact_number) > 20 THEN 'too_long'
            ELSE 'loaded'
        END AS outcome
    FROM branches
),
customer_rows AS (
    SELECT customer_id AS id,
        CASE
            WHEN length(first_name) > 50 OR length(last_name) > 50
                OR length(email) > 100 OR length(phone_number) > 15 THEN 'too_long'
            WHEN customer_id > min(customer_id) OVER (PARTITION BY email) THEN 'repeated_email'
            ELSE 'loaded'
        END AS outcome
    FROM bank_customers
),
account_rows AS (
    SELECT account_id AS id,
        CASE
            WHEN account_type NOT IN ('Savings', 'Checking', 'Credit')
                OR account_status NOT IN ('Active', 'Inactive') THEN 'bad_value'
            WHEN customer_id IS DISTINCT FROM c.id OR branch_id IS DISTINCT FROM b.id
                THEN 'no_parent'
            ELSE 'loaded'
        END AS outcome
    FROM accounts
    LEFT JOIN customer_rows AS c ON c.id = customer_id AND c.outcome = 'loaded'
    LEFT JOIN branch_rows AS b ON b.id = branch_id AND b.outcome = 'loaded'
),
transaction_rows AS (
    SELECT transaction_id AS id,
        CASE
            WHEN transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
                THEN 'bad_value'
            WHEN account_id IS DISTINCT FROM a.id THEN 'no_parent'
            ELSE 'loaded'
        END AS outcome
    FROM bank_transactions
    LEFT JOIN account_rows AS a ON a.id = account_id AND a.outcome = 'loaded'
)
SELECT table_name, outcome, count(*) AS row_count, min(id) AS min_key, max(id) AS max_key
FROM (
    SELECT 'branches' AS table_name, * FROM branch_rows
    UNION ALL SELECT 'bank_customers', * FROM customer_rows
    UNION ALL SELECT 'accounts', * FROM account_rows
    UNION ALL SELECT 'bank_transactions', * FROM transaction_rows
)
GROUP BY ALL
