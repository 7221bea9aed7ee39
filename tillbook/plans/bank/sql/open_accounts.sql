WITH valid AS (
    SELECT DISTINCT *
    FROM bank_changes
    WHERE request_type = 'open_account'
        AND coalesce(account_type IN ('Savings', 'Checking', 'Credit'), true)
        AND coalesce(account_status IN ('Active', 'Inactive'), true)
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bank_customers))
)
SELECT seq,
    (SELECT coalesce(max(a.account_id), 0) FROM accounts AS a)
        + row_number() OVER (ORDER BY seq) AS account_id,
    customer_id,
    account_type,
    if(list_contains(omitted_columns, 'balance'), 0, balance) AS balance,
    account_status,
    if(list_contains(omitted_columns, 'created_at'), requested_at::DATE, created_at) AS created_at
FROM valid
