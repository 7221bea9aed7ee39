WITH measured AS (
    SELECT 'branches' AS table_name, branch_id AS id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells,
        concat(branch_name, branch_location, branch_manager, contact_number) AS texts,
        NULL::DECIMAL(15, 2) AS money
    FROM branches
    UNION ALL
    SELECT 'bank_customers', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)],
        concat(first_name, last_name, email, phone_number, address), NULL
    FROM bank_customers
    UNION ALL
    SELECT 'accounts', account_id, [UNPACK(COLUMNS(*)::VARCHAR)],
        concat(account_type, account_status), balance
    FROM accounts
    UNION ALL
    SELECT 'bank_transactions', transaction_id, [UNPACK(COLUMNS(*)::VARCHAR)],
        concat(transaction_type, description), amount
    FROM bank_transactions
)
SELECT table_name, count(id) AS row_count, min(id) AS min_key, max(id) AS max_key,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(texts)), 0)::BIGINT AS text_length,
    sum(money) AS money_total
FROM (SELECT unnest(['branches', 'bank_customers', 'accounts', 'bank_transactions']) AS table_name)
LEFT JOIN measured USING (table_name)
GROUP BY ALL
