WITH RECURSIVE compared AS (
    SELECT customer_id,
        nullif(
            translate(
                trim(COLUMNS(['first_name', 'last_name', 'email', 'phone_number', 'address']), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            ''
        )
    FROM bank_customers
),
links AS (
    SELECT a.customer_id, b.customer_id AS other
    FROM compared AS a JOIN compared AS b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM compared AS a JOIN compared AS b USING (phone_number)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM compared AS a JOIN compared AS b USING (first_name, last_name, address)
),
reach AS (
    SELECT customer_id, customer_id AS reached
    FROM bank_customers
    UNION
    SELECT reach.customer_id, other
    FROM reach
    JOIN links ON links.customer_id = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY ALL
