WITH lines AS (
    SELECT user_id, date_trunc('month', order_date)::DATE AS month,
        min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY user_id) AS cohort_month,
        quantity::DECIMAL(20, 0) * price AS revenue
    FROM shop_users
    JOIN shop_orders USING (user_id)
    JOIN order_items USING (order_id)
    WHERE order_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM lines GROUP BY cohort_month
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
        count(DISTINCT user_id) AS active_users, coalesce(sum(revenue), 0) AS total_sales
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_users,
    active_users / cohort_size AS retention, total_sales,
    sum(total_sales) OVER (PARTITION BY cohort_month ORDER BY months_since) AS running_sales
FROM months
JOIN cohorts USING (cohort_month)
