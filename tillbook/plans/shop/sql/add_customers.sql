WITH calls AS (
    SELECT DISTINCT seq, username, email
    FROM shop_requests
    WHERE request_type = 'add_customer'
),
decided AS (
    SELECT *,
        if(
            EXISTS (SELECT * FROM shop_users AS known WHERE known.username = calls.username)
                OR (username IS NOT NULL AND seq > min(seq) OVER (PARTITION BY username)),
            'exists',
            'added'
        ) AS status
    FROM calls
)
SELECT *,
    CASE WHEN status = 'added' THEN
        (SELECT coalesce(max(user_id), 0) FROM shop_users)
        + row_number() OVER (PARTITION BY status ORDER BY seq)
    END AS user_id
FROM decided
