WITH corrections AS (
    SELECT DISTINCT seq, transaction_id, new_amount, requested_by, requested_at
    FROM bank_changes
    WHERE request_type = 'amend_transaction'
)
SELECT row_number() OVER (ORDER BY seq) AS audit_id, transaction_id, account_id, transaction_type,
    if(row_number() OVER own = 1, amount, lag(new_amount) OVER own) AS amount,
    transaction_date::TIMESTAMP AS transaction_date,
    NULL::BIGINT AS branch_id,
    NULL::VARCHAR AS notes,
    requested_by AS modified_by,
    requested_at AS modified_at
FROM corrections
JOIN bank_transactions USING (transaction_id)
WHERE account_id IS NOT NULL
WINDOW own AS (PARTITION BY transaction_id ORDER BY seq)
