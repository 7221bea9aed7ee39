WITH calls AS (
    SELECT 'posting_requests' AS feed, seq, requested_at, amount FROM posting_requests
    UNION
    SELECT 'bank_changes', seq, requested_at, new_amount FROM bank_changes
)
SELECT feed, requested_at::DATE AS log_date, count(*) AS call_count, min(seq) AS first_seq,
    max(seq) AS last_seq, coalesce(sum(amount), 0) AS amount_total
FROM calls
GROUP BY ALL
